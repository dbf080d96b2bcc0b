SELECT inventory_id, _loaded_at, 'stock_qty' AS column_name, stock_qty AS raw_value FROM typed_inventory WHERE units IS NULL
UNION ALL
SELECT inventory_id, _loaded_at, 'restock_date', restock_date FROM typed_inventory WHERE restocked IS NULL
