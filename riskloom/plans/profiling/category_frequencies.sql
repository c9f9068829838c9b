SELECT
    feature, value AS category, count(*) AS exams,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
    (row_number() OVER (PARTITION BY feature ORDER BY value))::INT AS place
FROM ${exam_readings}
WHERE feature IN ${codes} AND value IS NOT NULL
GROUP BY feature, value
