-- Each call once, with its latency null unless finite.
SELECT DISTINCT
    * REPLACE (CASE WHEN isfinite(latency_s) THEN latency_s END AS latency_s),
    coalesce(http_status::VARCHAR, 'none') AS status,
    coalesce(http_status >= 500, true) AS failed
FROM access_log
