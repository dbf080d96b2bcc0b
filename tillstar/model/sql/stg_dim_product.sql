SELECT * EXCLUDE (_loaded_at)
FROM product_observations
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY product_id)
