SELECT breakdown, segment, count(*) AS total_sessions, sum(session_duration_sec) / count(*) / 60 AS avg_session_minutes
FROM silver_web_sessions UNPIVOT INCLUDE NULLS (segment FOR breakdown IN (source, medium, device))
GROUP BY ALL
