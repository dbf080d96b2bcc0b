SELECT year_month, list(order_value ORDER BY order_value) AS order_values
FROM (SELECT year_month, order_id, sum(net_revenue) AS order_value FROM sales_detail GROUP BY ALL)
GROUP BY ALL
