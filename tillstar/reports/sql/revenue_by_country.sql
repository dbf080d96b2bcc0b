SELECT country, count(DISTINCT order_id) AS total_orders, CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS revenue
FROM sales_detail
GROUP BY ALL
