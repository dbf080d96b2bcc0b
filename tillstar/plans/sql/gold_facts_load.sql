SELECT *, 'SUCCESS' AS status
FROM (
    SELECT 'FACT_SALES', count(*), CAST(sum(net_revenue) AS DECIMAL(22, 2)) FROM fact_sales
    UNION ALL
    SELECT 'FACT_PAYMENTS', count(*), CAST(sum(amount) AS DECIMAL(22, 2)) FROM fact_payments
    UNION ALL
    SELECT 'FACT_SHIPMENTS', count(*), CAST(sum(shipping_cost) AS DECIMAL(22, 2)) FROM fact_shipments
    UNION ALL
    SELECT 'FACT_RETURNS', count(*), CAST(sum(refund_amount) AS DECIMAL(22, 2)) FROM fact_returns
    UNION ALL
    SELECT 'FACT_REVIEWS', count(*), CAST(sum(rating) AS DECIMAL(22, 2)) FROM fact_reviews
    UNION ALL
    SELECT 'FACT_WEB_SESSIONS', count(*), CAST(sum(session_duration_sec) AS DECIMAL(22, 2)) FROM fact_web_sessions
) facts(object_name, row_count, control_total)
