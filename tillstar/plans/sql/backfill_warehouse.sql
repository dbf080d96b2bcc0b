-- Run 1 sees the loads before 2025, runs 2 and 3 see all.
SELECT CAST(unnest([1, 2, 3]) AS BIGINT) AS run_number, object_name,
       unnest([early, late + changed, late + changed]) AS row_count,
       unnest(if(keyed, [early, late + changed - early, 0], NULL)) AS rows_inserted,
       unnest(if(keyed, [0, changed, 0], NULL)) AS rows_expired
FROM (
    SELECT object_name, earlier.row_count AS early, later.row_count AS late, coalesce(versions, 0) AS changed,
           object_name LIKE 'DIM%' AND object_name <> 'DIM_DATE' AS keyed
    FROM {first_load_sizes | _loaded_at < '2025-01-01'} earlier
    JOIN first_load_sizes later USING (object_name)
    LEFT JOIN (
        SELECT object_name, count(*) AS versions
        FROM {staged_hashes | _loaded_at < '2025-01-01'} earlier JOIN staged_hashes later USING (object_name, id)
        WHERE earlier.row_hash <> later.row_hash
        GROUP BY ALL
    ) USING (object_name)
)
