-- How each feature of each exam stands to the catalogue's rule.
SELECT
    exam_id, source, feature, ordinal,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN feature_kind = 'categorical' AND value <> trunc(value) THEN 'fractional'
        WHEN value < min_value THEN 'below'
        WHEN value > max_value THEN 'above'
        ELSE 'conforming'
    END AS verdict
FROM ${exam_readings} JOIN feature_catalog USING (feature)
