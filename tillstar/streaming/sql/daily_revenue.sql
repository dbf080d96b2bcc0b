SELECT date_key, count(*) AS order_lines, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS net_revenue
FROM fact_sales
GROUP BY ALL
