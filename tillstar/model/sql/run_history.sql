SELECT CASE log_name WHEN 'ingestion_log' THEN 'BRONZE' WHEN 'silver_run_log' THEN 'SILVER' ELSE 'GOLD' END AS layer,
       run_id, object_name, started_at, ended_at,
       if(log_name = 'ingestion_log', rows_loaded, row_count) AS row_count, status, error_message
FROM run_logs
