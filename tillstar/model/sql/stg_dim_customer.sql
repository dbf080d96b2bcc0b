SELECT * EXCLUDE (_loaded_at)
FROM customer_observations
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id)
