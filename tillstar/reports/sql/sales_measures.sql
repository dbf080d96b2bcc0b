SELECT year_month, category_name,
       CAST(sum(net_revenue) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(gross_revenue) AS DECIMAL(22, 2)) AS gross_revenue,
       CAST(sum(discount_amt) AS DECIMAL(22, 2)) AS total_discount,
       CAST(sum(tax_amt) AS DECIMAL(22, 2)) AS total_tax,
       CAST(sum(cost_amt) AS DECIMAL(22, 2)) AS total_cost,
       CAST(sum(gross_margin) AS DECIMAL(22, 2)) AS gross_margin,
       sum(gross_margin) / nullif(total_revenue, 0) AS gross_margin_pct,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS order_lines,
       total_revenue / total_orders AS avg_order_value,
       total_quantity / total_orders AS avg_items_per_order,
       count(DISTINCT customer_key) AS active_customers,
       total_revenue / active_customers AS revenue_per_customer,
       count(DISTINCT fact_sales.customer_id) AS active_customers_scd2_safe
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
GROUP BY year_month, category_name
