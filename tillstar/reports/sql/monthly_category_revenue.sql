SELECT date_trunc('month', full_date) AS sold, category_name, sum(net_revenue) AS revenue
FROM sales_detail
WHERE full_date IS NOT NULL
GROUP BY ALL
