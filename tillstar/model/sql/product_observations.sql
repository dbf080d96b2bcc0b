-- Each product, staged for the dimension with the latest lists, as every load saw it.
SELECT product_id, product_name, item.category_id, shelf.category_name, aisle.category_name AS parent_category, brand,
       item.supplier_id, supplier_name, country AS supplier_country, unit_price, cost, unit_margin,
       md5(array_to_string([coalesce(part, '') FOR part IN
           [product_name, shelf.category_name, brand, supplier_name, CAST(unit_price AS VARCHAR), CAST(cost AS VARCHAR)]
       ], '|')) AS row_hash,
       item._loaded_at
FROM products_per_load item
LEFT JOIN silver_categories shelf ON shelf.category_id = item.category_id
LEFT JOIN silver_categories aisle ON aisle.category_id = shelf.parent_category_id
LEFT JOIN silver_suppliers vendor ON vendor.supplier_id = item.supplier_id
