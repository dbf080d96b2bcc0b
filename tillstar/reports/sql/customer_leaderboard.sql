SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, full_name NULLS LAST, country NULLS LAST)
           AS revenue_rank, *
FROM (
    SELECT full_name, country, nullif(count(DISTINCT order_id), 0) AS total_orders,
           CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
           sum(net_revenue) / count(DISTINCT customer_key) FILTER (order_id IS NOT NULL) AS revenue_per_customer,
           avg(rating) AS avg_rating
    FROM (
        SELECT customer_key, order_id, net_revenue FROM fact_sales
        UNION ALL BY NAME SELECT customer_key, rating FROM fact_reviews WHERE rating IS NOT NULL
    ) JOIN dim_customer USING (customer_key)
    GROUP BY ALL
)
