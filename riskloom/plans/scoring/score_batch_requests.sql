SELECT
    request_id,
    coalesce(patient_id, 0) AS patient_id,
    CASE WHEN batch_size > 0 THEN 200 WHEN len(patients) = 0 THEN 500 ELSE 422 END AS http_status,
    probability, prediction, risk_level,
    batch_size AS total_patients,
    (sum(prediction) OVER (PARTITION BY request_id))::INT AS positive_cases,
    (sum(1 - prediction) OVER (PARTITION BY request_id))::INT AS negative_cases
FROM (SELECT request_id, patients FROM ${request_lists} WHERE endpoint = '/predict/batch')
LEFT JOIN ${scored_patients} USING (request_id)
