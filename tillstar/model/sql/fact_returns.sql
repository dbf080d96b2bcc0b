SELECT return_id, order_item_id, order_id,
       coalesce(date_key, -1) AS date_key,
       coalesce(customer_key, -1) AS customer_key, customer.customer_id, customer.valid_from AS customer_valid_from,
       coalesce(product_key, -1) AS product_key, product.product_id, product.valid_from AS product_valid_from,
       reason, refund_amount, return_date
FROM silver_returns
JOIN silver_order_items line USING (order_item_id)
JOIN silver_orders header USING (order_id)
LEFT JOIN dim_customer customer ON customer.customer_id = header.customer_id
    AND customer.valid_from <= return_date AND return_date < coalesce(customer.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_product product ON product.product_id = line.product_id
    AND product.valid_from <= return_date AND return_date < coalesce(product.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_date ON full_date = CAST(return_date AS DATE)
