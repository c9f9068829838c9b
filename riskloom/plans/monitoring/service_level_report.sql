SELECT
    date_trunc('hour', started_at) AS hour_start, count(*) AS requests, count(*) FILTER (failed) AS errors,
    errors / requests AS error_share, quantile_cont(latency_s, 0.95) AS p95_latency_s,
    p95_latency_s < 0.1 AS meets_latency, error_share < 0.001 AS meets_errors
FROM ${unique_calls}
GROUP BY hour_start
