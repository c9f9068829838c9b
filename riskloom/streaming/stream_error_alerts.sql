WITH errors AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY instance_id ORDER BY logged_at, log_id) AS quiet
    FROM ${parse_service_log}
    WHERE log_level IN ('ERROR', 'CRITICAL')
), spells AS (
    SELECT *, count(*) FILTER (quiet > INTERVAL 5 MINUTES) OVER (PARTITION BY instance_id ORDER BY logged_at) AS spell
    FROM errors
)
SELECT
    instance_id, min(logged_at) AS opened_at, max(logged_at) AS last_at, count(*) AS lines, min(log_level) AS severity,
    first(message ORDER BY logged_at, log_id) AS first_message
FROM spells
GROUP BY instance_id, spell
