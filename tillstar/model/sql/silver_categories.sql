SELECT lookup_id AS category_id,
       title_case(category_name) AS category_name,
       parent_category_id,
       _loaded_at, _ingestion_id
FROM raw_lookups
WHERE source_table = 'categories'
QUALIFY row_number() OVER (
    PARTITION BY lookup_id
    ORDER BY _loaded_at DESC, category_name DESC NULLS LAST, parent_category_id DESC NULLS LAST, _ingestion_id DESC
) = 1
