WITH members AS (
    SELECT *, unnest(['sex', 'source']) AS dimension, unnest([sex::VARCHAR, source]) AS subgroup
    FROM ${usable_outcomes}
    WHERE data_split = 'test'
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM members
    WINDOW by_score AS (PARTITION BY model_name, dimension, subgroup ORDER BY probability)
)
SELECT
    model_name, dimension, subgroup, count(*) AS records, sum(actual)::BIGINT AS positives, avg(is_right) AS accuracy,
    coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
    (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * (records - positives), 0) AS roc_auc
FROM ranked
GROUP BY model_name, dimension, subgroup
