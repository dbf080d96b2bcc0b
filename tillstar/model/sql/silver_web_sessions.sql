SELECT session_id, customer_id, session_start, session_end,
       CAST(epoch(date_trunc('second', session_end)) - epoch(date_trunc('second', session_start)) AS BIGINT)
           AS session_duration_sec,
       lower(trim(source, ' ')) AS source,
       lower(trim(medium, ' ')) AS medium,
       campaign_id,
       title_case(device) AS device,
       _loaded_at, _ingestion_id
FROM raw_web_sessions
WHERE session_end IS NULL OR session_end >= session_start
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY _loaded_at DESC, customer_id DESC NULLS LAST, session_start DESC NULLS LAST,
             session_end DESC NULLS LAST, source DESC NULLS LAST, medium DESC NULLS LAST,
             campaign_id DESC NULLS LAST, device DESC NULLS LAST, _ingestion_id DESC
) = 1
