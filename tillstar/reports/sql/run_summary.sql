SELECT layer, run_id, row_number() OVER (PARTITION BY layer ORDER BY min(started_at) DESC, run_id DESC) AS run_rank,
       count(*) AS tables_processed, CAST(sum(row_count) AS BIGINT) AS total_rows,
       min(started_at) AS run_start, max(ended_at) AS run_end,
       count(*) FILTER (status = 'SUCCESS') AS successes, count(*) FILTER (status = 'FAILED') AS failures
FROM run_history
GROUP BY layer, run_id
QUALIFY run_rank <= 5
