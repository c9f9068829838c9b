WITH hours AS (
    SELECT date_trunc('hour', started_at) AS hour_start, endpoint, list(latency_s) AS latencies
    FROM ${unique_calls}
    WHERE latency_s IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour_start, endpoint, len(latencies) AS calls, list_sum(latencies) AS latency_sum,
    [
        len([latency FOR latency IN latencies IF latency <= bound])
        FOR bound IN [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, 'infinity'::DOUBLE]
    ] AS buckets
FROM hours
