SELECT strftime(shown, '%Y-%m') AS year_month,
       CAST(sum(revenue) FILTER (sold = shown) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(revenue) FILTER (sold = shown - INTERVAL 1 YEAR) AS DECIMAL(22, 2)) AS revenue_py,
       (coalesce(total_revenue, 0) - revenue_py) / nullif(revenue_py, 0) AS revenue_yoy_pct,
       CAST(sum(revenue) FILTER (sold = shown - INTERVAL 1 MONTH) AS DECIMAL(22, 2)) AS revenue_prior_month,
       (coalesce(total_revenue, 0) - revenue_prior_month) / nullif(revenue_prior_month, 0) AS revenue_mom_pct,
       CAST(sum(revenue) FILTER (year(sold) = year(shown)) AS DECIMAL(22, 2)) AS revenue_ytd
FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2029-01-01', INTERVAL 1 MONTH) months(shown)
LEFT JOIN monthly_category_revenue ON sold <= shown
GROUP BY shown
