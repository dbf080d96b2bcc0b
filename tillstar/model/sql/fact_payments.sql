SELECT payment_id, order_id, transaction_id,
       coalesce(date_key, -1) AS date_key,
       coalesce(customer_key, -1) AS customer_key, customer.customer_id, customer.valid_from AS customer_valid_from,
       amount, payment_status, method AS payment_method, payment_date
FROM silver_payments
JOIN silver_orders header USING (order_id)
LEFT JOIN dim_customer customer ON customer.customer_id = header.customer_id
    AND customer.valid_from <= payment_date AND payment_date < coalesce(customer.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_date ON full_date = CAST(payment_date AS DATE)
