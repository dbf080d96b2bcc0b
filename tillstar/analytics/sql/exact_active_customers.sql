SELECT coalesce(year_month, CAST(year AS VARCHAR), 'all') AS period, count(*) AS order_lines,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM sales_detail
WHERE year IS NOT NULL
GROUP BY ROLLUP (year, year_month)
HAVING count(*) > 0
