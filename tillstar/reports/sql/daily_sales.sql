SELECT dim_date.*, count(DISTINCT order_id) AS total_orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(22, 2)) AS total_revenue
FROM dim_date LEFT JOIN fact_sales USING (date_key)
GROUP BY ALL
