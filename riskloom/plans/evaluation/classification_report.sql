WITH classes AS (
    SELECT
        model_name, data_split, class::VARCHAR AS label, count(*) FILTER (actual = class) AS support,
        coalesce(avg(is_right) FILTER (predicted = class), 0) AS precision_score,
        coalesce(avg(is_right) FILTER (actual = class), 0) AS recall,
        coalesce(2 * precision_score * recall / nullif(precision_score + recall, 0), 0) AS f1
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM ${usable_outcomes})
    GROUP BY model_name, data_split, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, data_split, 'macro avg', sum(support)::BIGINT, avg(precision_score), avg(recall), avg(f1)
FROM classes
GROUP BY model_name, data_split
UNION ALL
SELECT
    model_name, data_split, 'weighted avg', sum(support)::BIGINT,
    sum(COLUMNS(['precision_score', 'recall', 'f1']) * support) / sum(support)
FROM classes
GROUP BY model_name, data_split
