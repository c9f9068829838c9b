WITH readings AS ${exam_readings},
known AS (
    SELECT DISTINCT feature, value FROM cohort UNPIVOT (value FOR feature IN (COLUMNS(${model_codes})))
),
recognised AS (
    SELECT exam_id, count(*) AS known_codes FROM readings JOIN known USING (feature, value) GROUP BY exam_id
),
transformed AS (
    SELECT
        exam_id,
        map(list(output_name), list((value - center) / spread)) AS v,
        list(if(value = center, 1, 0) ORDER BY ordinal) FILTER (term_kind = 'indicator') AS indicators
    FROM readings JOIN ${fit_preprocessor_state} USING (feature)
    GROUP BY exam_id
)
SELECT
    exam_id, v['age'] AS age, v['trestbps'] AS trestbps, v['chol'] AS chol, v['thalach'] AS thalach,
    v['oldpeak'] AS oldpeak, coalesce(indicators, []) AS indicators,
    (6 - coalesce(known_codes, 0))::INT AS unknown_codes
FROM transformed LEFT JOIN recognised USING (exam_id)
