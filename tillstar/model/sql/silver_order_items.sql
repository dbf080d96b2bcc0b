SELECT order_item_id, order_id, product_id, quantity,
       price AS unit_price, rebate AS discount, levy AS tax,
       CAST(quantity * price - rebate + levy AS DECIMAL(12, 2)) AS line_total,
       _loaded_at, _ingestion_id
FROM (
    SELECT *, CAST(unit_price AS DECIMAL(10, 2)) AS price, CAST(coalesce(discount, 0) AS DECIMAL(10, 2)) AS rebate,
           CAST(coalesce(tax, 0) AS DECIMAL(10, 2)) AS levy
    FROM raw_order_items
    WHERE quantity > 0 AND unit_price >= 0
)
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY _loaded_at DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, discount DESC NULLS LAST, tax DESC NULLS LAST, _ingestion_id DESC
) = 1
