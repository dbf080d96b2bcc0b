SELECT layer, count(*) AS objects, CAST(sum(row_count) AS BIGINT) AS total_rows,
       count(*) FILTER (status = 'SUCCESS') AS successes, count(*) FILTER (status = 'FAILED') AS failures,
       max(ended_at) AS last_run
FROM run_history
GROUP BY ALL
