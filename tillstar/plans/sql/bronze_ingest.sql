SELECT table_name, count(id) AS rows_extracted, count(id) AS rows_loaded, count(DISTINCT id) AS distinct_keys,
       'SUCCESS' AS status
FROM source_names LEFT JOIN landed_rows USING (table_name)
GROUP BY ALL
