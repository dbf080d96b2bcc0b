SELECT CAST(run_number AS BIGINT) AS run_number,
       rows_total - lag(rows_total, 1, 0) OVER (ORDER BY run_number) AS rows_appended, rows_total, high_water_mark
FROM (
    SELECT run_number, count(_loaded_at) AS rows_total, max(_loaded_at) AS high_water_mark
    FROM (VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2025-07-01'), (3, 'infinity'), (4, 'infinity'))
        runs(run_number, horizon)
    LEFT JOIN raw_order_items ON _loaded_at < horizon
    GROUP BY ALL
)
