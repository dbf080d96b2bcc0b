SELECT ['country_age_band', 'country', 'age_band', 'all'][1 + grouping(country, age_band)] AS slice, country, age_band,
       count(DISTINCT customer_key) AS active_customers,
       sum(net_revenue) / count(DISTINCT customer_key) AS revenue_per_customer,
       sum(net_revenue) / count(DISTINCT order_id) AS avg_order_value,
       sum(quantity) / count(DISTINCT order_id) AS avg_items_per_order
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY CUBE (country, age_band)
HAVING count(*) > 0
