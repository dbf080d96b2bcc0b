SELECT customer_id, full_name, email, city, state, country, age_band, gender, signup_date,
       count(DISTINCT order_id) AS total_orders,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(coalesce(sum(gross_margin), 0) AS DECIMAL(22, 2)) AS total_margin,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(return_id) AS total_returns,
       CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(22, 2)) AS total_refunds,
       count(review_id) AS total_reviews, avg(rating) AS avg_rating
FROM dim_customer
LEFT JOIN (
    SELECT customer_id, order_id, net_revenue, gross_margin, order_date FROM fact_sales
    UNION ALL BY NAME SELECT customer_id, return_id, refund_amount FROM fact_returns
    UNION ALL BY NAME SELECT customer_id, review_id, rating FROM fact_reviews
) USING (customer_id)
WHERE is_current AND customer_id IS NOT NULL
GROUP BY ALL
