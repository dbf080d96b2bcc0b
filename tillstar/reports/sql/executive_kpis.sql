WITH choices AS (
    SELECT ['year_category', 'year', 'category', 'all'][1 + grouping(year, category_name)] AS slice, year, category_name,
           CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
           sum(gross_margin) / nullif(sum(net_revenue), 0) AS gross_margin_pct,
           count(DISTINCT order_id) AS total_orders,
           sum(net_revenue) / count(DISTINCT order_id) AS avg_order_value,
           count(DISTINCT customer_key) AS active_customers,
           grouping(category_name) AS all_categories, year(max(full_date)) AS latest
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY CUBE (year, category_name)
    HAVING count(*) > 0 AND (grouping(year) = 1 OR year IS NOT NULL)
)
SELECT choice.* EXCLUDE (all_categories, latest),
       (this.total_revenue - prior.total_revenue) / nullif(prior.total_revenue, 0) AS revenue_yoy_pct
FROM choices choice
LEFT JOIN choices this ON this.year = choice.latest AND this.all_categories = choice.all_categories
    AND this.category_name IS NOT DISTINCT FROM choice.category_name
LEFT JOIN choices prior ON prior.year = choice.latest - 1 AND prior.all_categories = choice.all_categories
    AND prior.category_name IS NOT DISTINCT FROM choice.category_name
