-- Every finite sample but the first of its series, with its growth since the one before.
SELECT
    *,
    lag(sample_value) OVER series AS earlier,
    sample_value < earlier AS was_reset,
    if(was_reset, sample_value, sample_value - earlier) AS growth
FROM (SELECT DISTINCT * FROM counter_samples WHERE isfinite(sample_value))
WINDOW series AS (
    PARTITION BY instance_id, metric, http_method, endpoint, http_status, le, prediction ORDER BY scraped_at, sample_id
)
QUALIFY earlier IS NOT NULL
