SELECT shipment_id, order_id,
       coalesce(date_key, -1) AS date_key,
       coalesce(customer_key, -1) AS customer_key, customer.customer_id, customer.valid_from AS customer_valid_from,
       shipping_status, carrier, shipping_cost, days_to_deliver, shipped_date, delivery_date
FROM silver_shipments
JOIN silver_orders header USING (order_id)
LEFT JOIN dim_customer customer ON customer.customer_id = header.customer_id
    AND customer.valid_from <= shipped_date AND shipped_date < coalesce(customer.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_date ON full_date = CAST(shipped_date AS DATE)
