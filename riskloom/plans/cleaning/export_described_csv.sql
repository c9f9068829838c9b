WITH figures AS (
    SELECT
        column_name, 'numeric' AS data_kind, count(value) AS present, count(DISTINCT value) AS distinct_values,
        sum(value) AS total
    FROM unnest(['record_id', 'target'] || ${features}) AS names (column_name)
    LEFT JOIN (SELECT * EXCLUDE (source) FROM cohort)
        UNPIVOT (value FOR column_name IN (COLUMNS(*))) USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'source', 'text', count(source), count(DISTINCT source), sum(length(source)) FROM cohort
)
SELECT
    list_position(['record_id'] || ${features} || ['target', 'source'], column_name)::INT AS ordinal,
    column_name, coalesce(description, column_name) AS header, data_kind, present, distinct_values, total
FROM figures LEFT JOIN feature_catalog ON feature = column_name
