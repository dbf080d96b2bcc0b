-- The size of each gold table after a single run-dated refresh of an empty warehouse.
SELECT object_name, row_count FROM gold_facts_load
UNION ALL SELECT object_name, current_rows FROM gold_dimensions_load
