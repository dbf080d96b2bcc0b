-- After two overwriting runs, on 2025-01-01 and 2027-01-01. The key values are arbitrary.
SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_key, * EXCLUDE (_loaded_at, _ingestion_id),
       if(_loaded_at < TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01') AS _updated_at
FROM silver_marketing_campaigns
UNION ALL BY NAME
SELECT -1 AS campaign_key, 'Unknown' AS campaign_name, 'Unknown' AS channel, TIMESTAMP '2025-01-01' AS _updated_at
