SELECT session_id,
       coalesce(date_key, -1) AS date_key,
       coalesce(customer_key, -1) AS customer_key, customer.customer_id, customer.valid_from AS customer_valid_from,
       coalesce(campaign_key, -1) AS campaign_key, campaign.campaign_id,
       source, medium, device, session_duration_sec, session_start
FROM silver_web_sessions visit
LEFT JOIN dim_customer customer ON customer.customer_id = visit.customer_id
    AND customer.valid_from <= session_start AND session_start < coalesce(customer.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_campaign campaign ON campaign.campaign_id = visit.campaign_id
LEFT JOIN dim_date ON full_date = CAST(session_start AS DATE)
