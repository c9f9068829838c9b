SELECT
    request_id, if(patient_id = 1, 200, 422) AS http_status, if(patient_id = 1, '1.0.0', NULL) AS model_version,
    probability, prediction, risk_level
FROM (SELECT DISTINCT request_id FROM score_requests WHERE endpoint = '/predict')
LEFT JOIN ${scored_patients} USING (request_id)
