-- After two overwriting runs, on 2025-01-01 and 2027-01-01. The key values are arbitrary.
SELECT row_number() OVER (ORDER BY coupon_id) AS coupon_key, * EXCLUDE (_loaded_at, _ingestion_id),
       if(_loaded_at < TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01') AS _updated_at
FROM silver_coupons
UNION ALL BY NAME
SELECT -1 AS coupon_key, 'Unknown' AS code, 'Unknown' AS discount_type, TIMESTAMP '2025-01-01' AS _updated_at
