SELECT lookup_id AS coupon_id,
       upper(trim(code, ' ')) AS code,
       upper(trim(discount_type, ' ')) AS discount_type,
       CAST(discount_value AS DECIMAL(10, 2)) AS discount_value,
       start_date, end_date,
       _loaded_at, _ingestion_id
FROM raw_lookups
WHERE source_table = 'coupons' AND discount_value > 0
QUALIFY row_number() OVER (
    PARTITION BY lookup_id
    ORDER BY _loaded_at DESC, code DESC NULLS LAST, discount_type DESC NULLS LAST, discount_value DESC NULLS LAST,
             start_date DESC NULLS LAST, end_date DESC NULLS LAST, _ingestion_id DESC
) = 1
