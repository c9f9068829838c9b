WITH training AS (
    SELECT
        feature, count(value) AS train_n, avg(value) AS train_mean, stddev_pop(value) AS train_std,
        min(value) AS low, max(value) AS high
    FROM unnest(${features}) AS names (feature)
    LEFT JOIN cohort UNPIVOT (value FOR feature IN (COLUMNS(${features}))) USING (feature)
    GROUP BY feature
)
SELECT
    feature, train_n, train_mean, train_std,
    count(value) AS served_n, avg(value) AS served_mean, stddev_pop(value) AS served_std,
    CASE WHEN low < high THEN (served_mean - train_mean) / train_std END AS shift,
    count(*) FILTER (value NOT BETWEEN low AND high) AS outside
FROM training LEFT JOIN ${accepted_readings} USING (feature)
GROUP BY feature, train_n, train_mean, train_std, low, high
