SELECT object_name, total_rows AS row_count, coalesce(current_rows, total_rows) AS current_rows,
       total_rows AS distinct_keys, 'SUCCESS' AS status
FROM dimension_summary
