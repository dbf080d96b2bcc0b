SELECT breakdown, place, count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT customer_id) AS active_customers_scd2_safe
FROM dim_customer UNPIVOT INCLUDE NULLS (place FOR breakdown IN (state, city))
WHERE customer_key IN (SELECT customer_key FROM fact_sales)
GROUP BY ALL
