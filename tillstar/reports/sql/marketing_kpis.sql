SELECT total_sessions, total_orders / total_sessions AS conversion_rate_pct,
       seconds / total_sessions / 60 AS avg_session_minutes, total_orders
FROM (
    SELECT nullif(count(*), 0) AS total_sessions, sum(session_duration_sec) AS seconds,
           (SELECT nullif(count(DISTINCT order_id), 0) FROM fact_sales) AS total_orders
    FROM fact_web_sessions
)
