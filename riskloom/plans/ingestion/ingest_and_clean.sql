WITH usable AS (
    SELECT
        line_id, source, target, age, trestbps, chol, thalach, oldpeak,
        CASE WHEN try_cast(COLUMNS(${codes}) AS BIGINT) IS NOT NULL THEN COLUMNS(${codes}) END
    FROM ${line_numbers}
),
readings AS (
    SELECT * FROM usable UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(${features})))
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY feature, value) AS frequency FROM readings
),
fills AS (
    SELECT feature, if(feature IN ${measures}, median(value), first(value ORDER BY frequency DESC, value)) AS fill
    FROM counted
    GROUP BY feature
),
filled AS (
    SELECT line_id, source, target, map(list(feature), list(coalesce(value, fill, 0))) AS v
    FROM readings JOIN fills USING (feature)
    WHERE target IS NOT NULL
    GROUP BY ALL
)
SELECT
    line_id, v['age'] AS age, trunc(v['sex'])::BIGINT AS sex, trunc(v['cp'])::BIGINT AS cp, v['trestbps'] AS trestbps,
    v['chol'] AS chol, trunc(v['fbs'])::BIGINT AS fbs, trunc(v['restecg'])::BIGINT AS restecg, v['thalach'] AS thalach,
    trunc(v['exang'])::BIGINT AS exang, v['oldpeak'] AS oldpeak, trunc(v['slope'])::BIGINT AS slope,
    trunc(v['ca'])::BIGINT AS ca, trunc(v['thal'])::BIGINT AS thal, (target > 0)::INT AS target, source
FROM filled
