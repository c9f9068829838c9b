WITH readings AS (
    SELECT * REPLACE (if(feature IN ${codes} AND try_cast(value AS BIGINT) IS NULL, NULL, value) AS value)
    FROM ${exam_readings}
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY source, feature, value) AS frequency FROM readings
),
fills AS (
    SELECT
        source, feature, if(feature IN ${measures}, median(value), first(value ORDER BY frequency DESC, value)) AS fill
    FROM counted
    GROUP BY source, feature
),
filled AS (
    SELECT exam_id, source, severity, map(list(feature), list(coalesce(value, fill, 0))) AS v
    FROM readings JOIN fills USING (source, feature)
    WHERE severity IS NOT NULL
    GROUP BY ALL
)
SELECT
    exam_id, v['age'] AS age, trunc(v['sex'])::BIGINT AS sex, trunc(v['cp'])::BIGINT AS cp, v['trestbps'] AS trestbps,
    v['chol'] AS chol, trunc(v['fbs'])::BIGINT AS fbs, trunc(v['restecg'])::BIGINT AS restecg, v['thalach'] AS thalach,
    trunc(v['exang'])::BIGINT AS exang, v['oldpeak'] AS oldpeak, trunc(v['slope'])::BIGINT AS slope,
    trunc(v['ca'])::BIGINT AS ca, trunc(v['thal'])::BIGINT AS thal, (severity > 0)::INT AS target, source
FROM filled
