SELECT * FROM products_per_load QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY product_id)
