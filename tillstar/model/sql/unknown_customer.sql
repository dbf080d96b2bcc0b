SELECT -1 AS customer_key, 'Unknown' AS first_name, 'Unknown' AS last_name, 'Unknown' AS full_name, 'Unknown' AS city,
       'Unknown' AS state, 'Unknown' AS country, 'Unknown' AS age_band, 'Unknown' AS gender,
       'UNKNOWN' AS row_hash, TIMESTAMP '1900-01-01' AS valid_from, true AS is_current
