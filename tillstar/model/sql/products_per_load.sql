-- Each product, cleaned, as every load saw it.
SELECT product_id,
       trim(product_name, ' ') AS product_name,
       category_id,
       title_case(brand) AS brand,
       CAST(unit_price AS DECIMAL(10, 2)) AS unit_price,
       CAST(cost AS DECIMAL(10, 2)) AS cost,
       CAST(CAST(unit_price AS DECIMAL(10, 2)) - CAST(cost AS DECIMAL(10, 2)) AS DECIMAL(10, 2)) AS unit_margin,
       supplier_id,
       _loaded_at, _ingestion_id
FROM raw_products
WHERE unit_price > 0 AND cost >= 0
QUALIFY row_number() OVER (
    PARTITION BY product_id, _loaded_at
    ORDER BY _loaded_at DESC, product_name DESC NULLS LAST, category_id DESC NULLS LAST, brand DESC NULLS LAST,
             unit_price DESC NULLS LAST, cost DESC NULLS LAST, supplier_id DESC NULLS LAST, _ingestion_id DESC
) = 1
