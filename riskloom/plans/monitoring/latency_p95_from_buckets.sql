WITH sums AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, scraped_at) AS window_start, endpoint, le, sum(growth) AS calls
    FROM ${sample_increases}
    WHERE metric = 'api_request_latency_seconds_bucket' AND NOT isnan(le)
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        max(calls) FILTER (le = 'infinity'::DOUBLE) OVER histogram AS requests,
        lag(le) OVER (histogram ORDER BY le) AS le_below,
        lag(calls, 1, 0) OVER (histogram ORDER BY le) AS calls_below
    FROM sums
    WINDOW histogram AS (PARTITION BY window_start, endpoint)
)
SELECT
    window_start, endpoint, requests,
    if(
        le = 'infinity'::DOUBLE,
        le_below,
        coalesce(le_below, 0) + (le - coalesce(le_below, 0)) * (0.95 * requests - calls_below) / (calls - calls_below)
    ) AS p95_latency_s
FROM steps
WHERE requests > 0 AND calls >= 0.95 * requests
QUALIFY le = min(le) OVER (PARTITION BY window_start, endpoint)
