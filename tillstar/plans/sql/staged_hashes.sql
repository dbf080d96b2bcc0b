SELECT 'DIM_CUSTOMER' AS object_name, customer_id AS id, row_hash FROM stg_dim_customer
UNION ALL SELECT 'DIM_PRODUCT', product_id, row_hash FROM stg_dim_product
