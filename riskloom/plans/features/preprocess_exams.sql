WITH imputed AS ${impute_exams},
codes AS (
    SELECT exam_id, feature, value FROM imputed UNPIVOT (value FOR feature IN (COLUMNS(${model_codes})))
),
categories AS (
    SELECT DISTINCT feature, value AS category FROM codes QUALIFY value > min(value) OVER (PARTITION BY feature)
),
encoded AS (
    SELECT
        exam_id, list((value = category)::INT ORDER BY list_position(${model_codes}, feature), category) AS indicators
    FROM codes JOIN categories USING (feature)
    GROUP BY exam_id
),
scaled AS (
    SELECT
        exam_id, target,
        (COLUMNS(${measures}) - avg(COLUMNS(${measures})) OVER ())
            / coalesce(nullif(stddev_pop(COLUMNS(${measures})) OVER (), 0), 1)
    FROM imputed
)
SELECT exam_id, age, trestbps, chol, thalach, oldpeak, coalesce(indicators, []) AS indicators, target
FROM scaled LEFT JOIN encoded USING (exam_id)
