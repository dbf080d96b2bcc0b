SELECT year_month, payment_method, payment_status, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_payments
FROM fact_payments JOIN dim_date USING (date_key)
GROUP BY ALL
