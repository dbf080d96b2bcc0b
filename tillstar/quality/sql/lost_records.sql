SELECT fact_name,
       CASE WHEN line_problem IS NOT NULL THEN line_problem
            WHEN order_id IS NULL THEN 'order_id is null'
            WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'order_id never landed'
            ELSE 'order_id has no valid row' END AS reason,
       count(*) AS lost_rows, CAST(sum(amount) AS DECIMAL(22, 2)) AS lost_amount
FROM (
    SELECT 'FACT_SALES' AS fact_name, order_id, quantity * unit_price - discount AS amount, NULL AS line_problem
    FROM silver_order_items ANTI JOIN fact_sales USING (order_item_id)
    UNION ALL
    SELECT 'FACT_PAYMENTS', order_id, amount, NULL FROM silver_payments ANTI JOIN fact_payments USING (payment_id)
    UNION ALL
    SELECT 'FACT_SHIPMENTS', order_id, shipping_cost, NULL
    FROM silver_shipments ANTI JOIN fact_shipments USING (shipment_id)
    UNION ALL
    SELECT 'FACT_RETURNS', order_id, refund_amount,
           CASE WHEN order_item_id IS NULL THEN 'order_item_id is null'
                WHEN order_item_id NOT IN (SELECT order_item_id FROM raw_order_items) THEN 'order_item_id never landed'
                WHEN quantity IS NULL THEN 'order_item_id has no valid row' END
    FROM silver_returns ANTI JOIN fact_returns USING (return_id) LEFT JOIN silver_order_items USING (order_item_id)
)
GROUP BY ALL
