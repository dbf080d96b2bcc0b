SELECT shipment_id, order_id, shipped_date, delivery_date,
       upper(trim(shipping_status, ' ')) AS shipping_status,
       CAST(if(shipping_cost < 0, 0, shipping_cost) AS DECIMAL(10, 2)) AS shipping_cost,
       title_case(carrier) AS carrier,
       CAST(delivery_date AS DATE) - CAST(shipped_date AS DATE) AS days_to_deliver,
       _loaded_at, _ingestion_id
FROM raw_shipments
WHERE delivery_date IS NULL OR delivery_date >= shipped_date
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY _loaded_at DESC, order_id DESC NULLS LAST, shipped_date DESC NULLS LAST, delivery_date DESC NULLS LAST,
             shipping_status DESC NULLS LAST, shipping_cost DESC NULLS LAST, carrier DESC NULLS LAST,
             _ingestion_id DESC
) = 1
