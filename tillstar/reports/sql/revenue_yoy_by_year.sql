SELECT *, max(if(is_latest_year, revenue_yoy_pct, NULL)) OVER () AS revenue_yoy_latest_year
FROM (
    SELECT shown AS year,
           CAST(sum(revenue) FILTER (year(sold) = shown) AS DECIMAL(22, 2)) AS total_revenue,
           CAST(sum(revenue) FILTER (year(sold) = shown - 1) AS DECIMAL(22, 2)) AS revenue_py,
           (coalesce(total_revenue, 0) - revenue_py) / nullif(revenue_py, 0) AS revenue_yoy_pct,
           shown IS NOT DISTINCT FROM (SELECT year(max(sold)) FROM monthly_category_revenue) AS is_latest_year
    FROM range(2022, 2029) years(shown)
    LEFT JOIN monthly_category_revenue ON year(sold) <= shown
    GROUP BY shown
)
