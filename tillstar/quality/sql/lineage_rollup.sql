SELECT _ingestion_id, _loaded_at, count(*) AS row_count FROM silver_orders GROUP BY ALL
