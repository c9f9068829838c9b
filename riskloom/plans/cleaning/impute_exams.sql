WITH fills AS (
    SELECT feature, if(present > 0 OR feature IN ${codes}, fill_value, NULL) AS fill FROM ${imputation_fill_values}
),
imputed AS (
    SELECT
        exam_id, severity, map(list(feature), list(coalesce(value, fill))) AS v,
        count(fill) FILTER (value IS NULL) AS filled
    FROM ${exam_readings} JOIN fills USING (feature)
    GROUP BY exam_id, severity
)
SELECT
    exam_id, v['age'] AS age, v['sex'] AS sex, v['cp'] AS cp, v['trestbps'] AS trestbps, v['chol'] AS chol,
    v['fbs'] AS fbs, v['restecg'] AS restecg, v['thalach'] AS thalach, v['exang'] AS exang, v['oldpeak'] AS oldpeak,
    v['slope'] AS slope, v['ca'] AS ca, v['thal'] AS thal, if(severity > 0, 1, 0) AS target, filled::INT AS filled
FROM imputed
