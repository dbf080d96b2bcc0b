SELECT order_item_id, order_id,
       coalesce(date_key, -1) AS date_key,
       coalesce(customer_key, -1) AS customer_key, customer.customer_id, customer.valid_from AS customer_valid_from,
       coalesce(product_key, -1) AS product_key, product.product_id, product.valid_from AS product_valid_from,
       coalesce(campaign_key, -1) AS campaign_key, campaign.campaign_id,
       coalesce(coupon_key, -1) AS coupon_key, coupon.coupon_id,
       quantity, line.unit_price,
       CAST(quantity * line.unit_price AS DECIMAL(12, 2)) AS gross_revenue,
       discount AS discount_amt, tax AS tax_amt,
       CAST(gross_revenue - discount AS DECIMAL(12, 2)) AS net_revenue,
       CAST(coalesce(quantity * cost, 0) AS DECIMAL(12, 2)) AS cost_amt,
       CAST(net_revenue - cost_amt AS DECIMAL(12, 2)) AS gross_margin,
       order_date
FROM silver_order_items line
JOIN silver_orders header USING (order_id)
LEFT JOIN dim_customer customer ON customer.customer_id = header.customer_id
    AND customer.valid_from <= order_date AND order_date < coalesce(customer.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_product product ON product.product_id = line.product_id
    AND product.valid_from <= order_date AND order_date < coalesce(product.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_campaign campaign ON campaign.campaign_id = header.campaign_id
LEFT JOIN dim_coupon coupon ON coupon.coupon_id = header.coupon_id
LEFT JOIN dim_date ON full_date = CAST(order_date AS DATE)
