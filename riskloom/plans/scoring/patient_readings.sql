-- One row per patient and feature, with the value as a number and the rule that it breaks, if any.
WITH patients AS (
    SELECT *, unnest(patients) AS patient, generate_subscripts(patients, 1)::INT AS patient_id FROM ${request_lists}
),
members AS (
    SELECT request_id, patient_id, key AS feature, type, trim(value ->> '$', e' \t\r\n') AS bare
    FROM patients, LATERAL json_each(patient)
    QUALIFY id = max(id) OVER (PARTITION BY request_id, patient_id, key)
)
SELECT
    request_id, client_id, received_at, endpoint, patient_id, len(patients)::INT AS batch_size, feature,
    CASE
        WHEN type = 'BOOLEAN' THEN (bare = 'true')::DOUBLE
        WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE)
    END AS value,
    CASE
        WHEN json_type(patient) IS DISTINCT FROM 'OBJECT' THEN 'record'
        WHEN coalesce(type, 'NULL') = 'NULL' THEN 'missing'
        WHEN value IS NULL OR (feature_kind = 'categorical' AND value <> trunc(value)) THEN 'type'
        WHEN value NOT BETWEEN min_value AND max_value THEN 'range'
    END AS rule
FROM (SELECT *, unnest(${features}) AS feature FROM patients)
JOIN feature_catalog USING (feature)
LEFT JOIN members USING (request_id, patient_id, feature)
