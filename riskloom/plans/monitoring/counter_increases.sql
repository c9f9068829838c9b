SELECT
    date_trunc('minute', scraped_at) AS minute_start, metric, http_method, endpoint, http_status, prediction,
    sum(growth) AS increase, sum(growth) / 60 AS per_second, count(*) FILTER (was_reset) AS resets
FROM ${sample_increases}
WHERE metric IN ('api_requests_total', 'predictions_total')
GROUP BY ALL
