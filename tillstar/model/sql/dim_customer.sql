-- A version for each load that changed the hash. The key values are arbitrary.
SELECT row_number() OVER (ORDER BY customer_id, _loaded_at) AS customer_key, * EXCLUDE (_loaded_at),
       if(row_number() OVER history = 1, TIMESTAMP '1900-01-01', _loaded_at) AS valid_from,
       lead(_loaded_at) OVER history AS valid_to, lead(_loaded_at) OVER history IS NULL AS is_current
FROM (
    SELECT *
    FROM customer_observations
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY _loaded_at)
)
WINDOW history AS (PARTITION BY customer_id ORDER BY _loaded_at)
UNION ALL BY NAME
SELECT * FROM unknown_customer
