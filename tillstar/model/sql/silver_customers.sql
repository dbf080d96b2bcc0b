SELECT * FROM customers_per_load QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id)
