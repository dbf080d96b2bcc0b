SELECT carrier, count(*) AS total_shipments, avg(days_to_deliver) AS avg_days_to_deliver,
       avg(shipping_cost) AS avg_shipping_cost
FROM fact_shipments
GROUP BY ALL
