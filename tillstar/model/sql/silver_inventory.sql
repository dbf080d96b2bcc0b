SELECT inventory_id,
       product_id,
       upper(trim(warehouse, ' ')) AS warehouse,
       if(units < 0, 0, units) AS stock_qty,
       restocked AS restock_date,
       _loaded_at, _ingestion_id
FROM typed_inventory
QUALIFY row_number() OVER (
    PARTITION BY inventory_id
    ORDER BY _loaded_at DESC, product_id DESC NULLS LAST, warehouse DESC NULLS LAST, stock_qty DESC NULLS LAST,
             restock_date DESC NULLS LAST, _ingestion_id DESC
) = 1
