SELECT *, total_orders / total_sessions AS conversion_rate_pct
FROM (
    SELECT category_name, CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
           nullif(count(DISTINCT order_id), 0) AS total_orders, nullif(count(return_id), 0) AS total_returns,
           total_returns / nullif(count(order_id), 0) AS return_rate_pct, avg(rating) AS avg_rating,
           (SELECT nullif(count(*), 0) FROM fact_web_sessions JOIN dim_campaign USING (campaign_key)
            WHERE date_key // 10000 = 2025 AND channel = 'Social') AS total_sessions,
           (SELECT CAST(sum(amount) AS DECIMAL(22, 2)) FROM fact_payments
            WHERE date_key // 10000 = 2025) AS total_payments
    FROM (
        SELECT date_key, product_key, order_id, net_revenue
        FROM fact_sales JOIN dim_campaign USING (campaign_key) WHERE channel = 'Social'
        UNION ALL BY NAME SELECT date_key, product_key, return_id FROM fact_returns
        UNION ALL BY NAME SELECT date_key, product_key, rating FROM fact_reviews
    ) JOIN dim_product USING (product_key)
    WHERE date_key // 10000 = 2025
    GROUP BY category_name
)
