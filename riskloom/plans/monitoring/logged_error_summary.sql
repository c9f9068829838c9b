SELECT
    date_trunc('hour', logged_at) AS hour_start, log_level, split_part(message, ':', 1) AS cause, count(*) AS lines,
    count(DISTINCT instance_id) AS instances, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM ${parse_service_log}
WHERE log_level IN ('ERROR', 'CRITICAL')
GROUP BY ALL
