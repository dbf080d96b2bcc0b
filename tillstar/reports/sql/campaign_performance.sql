SELECT campaign_name, channel, budget, nullif(count(session_id), 0) AS total_sessions,
       CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
       sum(net_revenue) / nullif(budget, 0) AS revenue_per_budget
FROM (
    SELECT campaign_key, net_revenue FROM fact_sales
    UNION ALL BY NAME SELECT campaign_key, session_id FROM fact_web_sessions
) JOIN dim_campaign USING (campaign_key)
GROUP BY campaign_name, channel, budget
