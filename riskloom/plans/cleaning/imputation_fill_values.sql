WITH counted AS (
    SELECT *, count(value) OVER (PARTITION BY feature, value) AS frequency FROM ${exam_readings}
)
SELECT
    feature,
    CASE WHEN count(value) = 0 THEN 'zero' WHEN feature IN ${measures} THEN 'median' ELSE 'mode' END AS strategy,
    coalesce(if(feature IN ${measures}, median(value), first(value ORDER BY frequency DESC, value)), 0) AS fill_value,
    count(value) AS present,
    count(exam_id) - count(value) AS missing
FROM unnest(${features}) AS names (feature) LEFT JOIN counted USING (feature)
GROUP BY feature
