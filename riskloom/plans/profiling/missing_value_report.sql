WITH gaps AS (
    SELECT feature AS column_name, count(*) - count(value) AS missing, 100 * missing / count(*) AS missing_pct
    FROM ${exam_readings}
    GROUP BY feature
)
SELECT
    *,
    (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS place,
    (sum(missing) OVER ())::BIGINT AS total_missing
FROM gaps
WHERE missing > 0
