SELECT 'GOLD' AS layer, object_name, row_count, status, control_total FROM gold_facts_load
UNION ALL SELECT 'GOLD', object_name, row_count, status, NULL FROM gold_dimensions_load
UNION ALL SELECT 'SILVER', table_name, row_count, status, NULL FROM silver_refresh
UNION ALL SELECT 'BRONZE', table_name, rows_loaded, status, NULL FROM bronze_ingest
