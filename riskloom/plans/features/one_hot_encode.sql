WITH codes AS (
    SELECT
        exam_id, feature, try_cast(trunc(value) AS BIGINT) AS category,
        feature || '_' || coalesce(category::VARCHAR, 'nan') AS indicator
    FROM ${exam_readings}
    WHERE feature IN ${model_codes}
    QUALIFY dense_rank() OVER (PARTITION BY feature ORDER BY category NULLS LAST) > 1
)
SELECT
    exam_id,
    coalesce(list(indicator ORDER BY list_position(${model_codes}, feature)) FILTER (feature IS NOT NULL), []) AS ones,
    (SELECT count(DISTINCT indicator) FROM codes)::INT AS width
FROM exams LEFT JOIN codes USING (exam_id)
GROUP BY exam_id
