SELECT lookup_id AS supplier_id,
       title_case(supplier_name) AS supplier_name,
       title_case(country) AS country,
       if(lead_time_days < 0, 0, lead_time_days) AS lead_time_days,
       _loaded_at, _ingestion_id
FROM raw_lookups
WHERE source_table = 'suppliers'
QUALIFY row_number() OVER (
    PARTITION BY lookup_id
    ORDER BY _loaded_at DESC, supplier_name DESC NULLS LAST, country DESC NULLS LAST,
             lead_time_days DESC NULLS LAST, _ingestion_id DESC
) = 1
