SELECT
    time_bucket(INTERVAL 10 SECONDS, started_at) AS window_start, http_method, endpoint, status,
    count(*) AS requests, count(*) / 10 AS per_second
FROM ${unique_calls}
GROUP BY ALL
