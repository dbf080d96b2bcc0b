SELECT nullif(count(*), 0) / (SELECT nullif(count(*), 0) FROM fact_sales) AS return_rate_pct,
       CAST(sum(refund_amount) AS DECIMAL(22, 2)) AS total_refunds,
       (SELECT avg(days_to_deliver) FROM fact_shipments) AS avg_days_to_deliver,
       (SELECT avg(rating) FROM fact_reviews) AS avg_rating,
       (SELECT avg(shipping_cost) FROM fact_shipments) AS avg_shipping_cost
FROM fact_returns
