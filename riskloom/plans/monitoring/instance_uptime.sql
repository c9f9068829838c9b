WITH probes AS (
    SELECT
        instance_id, sample_value,
        row_number() OVER (PARTITION BY instance_id ORDER BY scraped_at, sample_id)
            - row_number() OVER (PARTITION BY instance_id, sample_value ORDER BY scraped_at, sample_id) AS streak
    FROM (SELECT DISTINCT * FROM counter_samples WHERE metric = 'up' AND sample_value IN (0, 1))
),
streaks AS (
    SELECT instance_id, count(*) AS probes, count(*) FILTER (sample_value = 0) AS failures
    FROM probes
    GROUP BY instance_id, sample_value, streak
)
SELECT
    instance_id, sum(probes)::BIGINT AS scrapes, sum(failures)::BIGINT AS failed,
    (scrapes - failed) / scrapes AS uptime, uptime >= 0.999 AS meets_target,
    count(*) FILTER (failures >= 3) AS outages, max(failures) AS longest_streak
FROM streaks
GROUP BY instance_id
