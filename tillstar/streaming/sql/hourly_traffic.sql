SELECT date_trunc('hour', session_start) AS hour_start, source, count(*) AS total_sessions,
       count(*) - count(session_end) AS open_sessions, CAST(sum(session_duration_sec) AS BIGINT) AS total_seconds
FROM silver_web_sessions
GROUP BY ALL
