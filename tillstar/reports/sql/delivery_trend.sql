SELECT year_month, count(*) AS total_shipments, avg(days_to_deliver) AS avg_days_to_deliver
FROM fact_shipments JOIN dim_date USING (date_key)
GROUP BY ALL
