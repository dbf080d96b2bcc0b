SELECT order_item_id, order_id, full_date, year, quarter, month_num, month_name, year_month, is_weekend,
       dim_customer.customer_id, full_name AS customer_name, city, state, country, age_band, gender,
       dim_product.product_id, product_name, category_name, brand, supplier_name,
       campaign_name, channel, code AS coupon_code, discount_type,
       quantity, gross_revenue, discount_amt, tax_amt, net_revenue, cost_amt, gross_margin
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_campaign USING (campaign_key)
JOIN dim_coupon USING (coupon_key)
