WITH calls AS (
    SELECT
        *,
        date_trunc('minute', started_at) AS minute_start,
        count(*) OVER (PARTITION BY client_id, minute_start) AS load
    FROM ${unique_calls}
)
SELECT
    client_id, count(*) AS requests, count(*) FILTER (http_status = 422) AS rejected,
    count(*) FILTER (failed) AS errors, min(started_at) AS first_seen, max(started_at) AS last_seen,
    quantile_cont(latency_s, 0.95) AS p95_latency_s,
    first(minute_start ORDER BY load DESC, minute_start) AS peak_minute, max(load) AS peak_requests
FROM calls
GROUP BY client_id
