SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS version_number,
       city, valid_from, valid_to, is_current, count(DISTINCT order_id) AS total_orders,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(22, 2)) AS total_revenue
FROM dim_customer LEFT JOIN fact_sales USING (customer_key, customer_id)
WHERE customer_key > 0
GROUP BY customer_id, city, valid_from, valid_to, is_current
