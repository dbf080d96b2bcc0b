SELECT lookup_id AS campaign_id,
       trim(campaign_name, ' ') AS campaign_name,
       title_case(channel) AS channel,
       start_date, end_date,
       CAST(budget AS DECIMAL(12, 2)) AS budget,
       end_date - start_date AS duration_days,
       _loaded_at, _ingestion_id
FROM raw_lookups
WHERE source_table = 'marketing_campaigns' AND start_date <= end_date
QUALIFY row_number() OVER (
    PARTITION BY lookup_id
    ORDER BY _loaded_at DESC, campaign_name DESC NULLS LAST, channel DESC NULLS LAST, start_date DESC NULLS LAST,
             end_date DESC NULLS LAST, budget DESC NULLS LAST, _ingestion_id DESC
) = 1
