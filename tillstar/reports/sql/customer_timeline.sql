SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_time, event_type, event_id) AS event_number,
       event_type, event_id, event_time, order_id, amount, rating
FROM (
    SELECT customer_id, 'order' AS event_type, order_id AS event_id, order_date AS event_time, order_id,
           CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS amount, NULL AS rating
    FROM fact_sales GROUP BY ALL
    UNION ALL SELECT customer_id, 'return', return_id, return_date, order_id, refund_amount, NULL FROM fact_returns
    UNION ALL SELECT customer_id, 'review', review_id, review_date, order_id, NULL, rating FROM fact_reviews
)
WHERE customer_id IS NOT NULL
