SELECT table_name, bronze_rows, silver_rows, invalid_rows, bronze_rows - silver_rows - invalid_rows AS superseded_rows,
       silver_rows - bronze_rows AS diff, if(bronze_rows = 0, 0, 100 * silver_rows / bronze_rows) AS pct_kept
FROM (
    SELECT table_name, count(id) AS bronze_rows, count(id) FILTER (passes IS NOT TRUE) AS invalid_rows
    FROM source_names LEFT JOIN landed_rows USING (table_name) GROUP BY ALL
) JOIN (
    SELECT table_name, count(_loaded_at) AS silver_rows
    FROM source_names LEFT JOIN cleaned_rows USING (table_name) GROUP BY ALL
) USING (table_name)
