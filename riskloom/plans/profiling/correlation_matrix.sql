WITH exam_values AS (
    SELECT [*COLUMNS(${features}), (target > 0)::DOUBLE] AS v FROM ${exam_numbers}
    UNION ALL
    SELECT []
),
positions AS (
    SELECT v, a, unnest(range(1, a)) AS b FROM (SELECT v, unnest(range(2, 15)) AS a FROM exam_values)
)
SELECT
    (${features} || ['target'])[a] AS column_a,
    (${features})[b] AS column_b,
    count(v[a] + v[b]) AS pairs,
    nullif(corr(v[a], v[b]), 'nan'::DOUBLE) AS r
FROM positions
GROUP BY a, b
