WITH grades AS (
    SELECT target AS severity, count(*) AS exams FROM exams WHERE isfinite(target) GROUP BY target
)
SELECT
    severity,
    (severity > 0)::INT AS target,
    if(severity > 0, 'Disease', 'No Disease') AS label,
    exams,
    100 * exams / sum(exams) OVER () AS pct,
    (sum(exams) OVER (PARTITION BY severity > 0))::BIGINT AS class_exams,
    100 * class_exams / sum(exams) OVER () AS class_pct,
    if(sum(exams * target) OVER () / sum(exams) OVER () BETWEEN 0.4 AND 0.6, 'Well balanced', 'Imbalanced') AS balance
FROM grades
