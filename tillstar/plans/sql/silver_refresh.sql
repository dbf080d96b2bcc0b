SELECT table_name, count(_loaded_at) AS row_count, min(_loaded_at) AS oldest_load, max(_loaded_at) AS newest_load,
       'SUCCESS' AS status
FROM source_names LEFT JOIN cleaned_rows USING (table_name)
GROUP BY ALL
