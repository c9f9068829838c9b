WITH readings AS (
    SELECT feature, value FROM cohort UNPIVOT (value FOR feature IN (COLUMNS(${features})))
),
terms AS (
    SELECT
        feature AS output_name, 'scaled' AS term_kind, feature, avg(value) AS center,
        if(min(value) < max(value), stddev_pop(value), 1) AS spread
    FROM readings
    WHERE feature IN ${measures}
    GROUP BY feature
    UNION ALL
    SELECT DISTINCT feature || '_' || value::BIGINT, 'indicator', feature, value, 1
    FROM readings
    WHERE feature IN ${model_codes}
    QUALIFY value > min(value) OVER (PARTITION BY feature)
)
SELECT (row_number() OVER (ORDER BY list_position(${measures} || ${model_codes}, feature), center))::INT AS ordinal, *
FROM terms
