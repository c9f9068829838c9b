WITH calls AS ${unique_calls},
timed AS (
    SELECT endpoint, latency_s FROM calls WHERE latency_s IS NOT NULL
),
bounded AS (
    SELECT *, unnest(string_split('0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf', ' ')) AS le
    FROM timed
)
SELECT 'api_requests_total' AS metric, http_method, endpoint, status, '' AS le, count(*)::DOUBLE AS amount
FROM calls
GROUP BY http_method, endpoint, status
UNION ALL
SELECT 'api_request_latency_seconds_count', '', endpoint, '', '', count(*) FROM timed GROUP BY endpoint
UNION ALL
SELECT 'api_request_latency_seconds_sum', '', endpoint, '', '', sum(latency_s) FROM timed GROUP BY endpoint
UNION ALL
SELECT 'api_request_latency_seconds_bucket', '', endpoint, '', le, count(*) FILTER (latency_s <= le::DOUBLE)
FROM bounded
GROUP BY endpoint, le
