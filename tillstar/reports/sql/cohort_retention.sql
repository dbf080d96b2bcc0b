WITH dated AS (
    SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_id)) AS joined
    FROM sales_detail
    WHERE full_date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT strftime(joined, '%Y-%m') AS cohort_month,
       12 * (year - year(joined)) + month_num - month(joined) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS retained_customers,
       count(DISTINCT customer_id) / cohort_size AS retention_pct,
       CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue
FROM dated JOIN (SELECT joined, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL) USING (joined)
GROUP BY cohort_month, months_since, cohort_size
