SELECT category_name, strftime(shown, '%Y-%m') AS year_month,
       CAST(sum(revenue) FILTER (sold = shown) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(revenue) FILTER (sold BETWEEN '2024-07-01' AND shown) AS DECIMAL(22, 2)) AS revenue_running_total,
       CAST(sum(revenue) FILTER (sold BETWEEN date_trunc('year', shown) AND shown) AS DECIMAL(22, 2)) AS revenue_ytd,
       CAST(sum(revenue) FILTER (sold = shown - INTERVAL 1 MONTH) AS DECIMAL(22, 2)) AS revenue_prior_month
FROM (
    SELECT *, unnest(range(TIMESTAMP '2024-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS shown
    FROM monthly_category_revenue
    QUALIFY bool_or(sold BETWEEN '2024-07-01' AND '2025-06-01') OVER (PARTITION BY category_name)
)
GROUP BY category_name, shown
