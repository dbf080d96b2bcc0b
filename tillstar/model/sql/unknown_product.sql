SELECT -1 AS product_key, 'Unknown' AS product_name, 'Unknown' AS category_name, 'Unknown' AS parent_category,
       'Unknown' AS brand, 'Unknown' AS supplier_name, 'Unknown' AS supplier_country,
       'UNKNOWN' AS row_hash, TIMESTAMP '1900-01-01' AS valid_from, true AS is_current
