SELECT request_id, 0 AS patient_id, '' AS feature, 'body' AS rule, client_id
FROM ${request_lists}
WHERE endpoint IN ('/predict', '/predict/batch') AND patients IS NULL
UNION
SELECT request_id, patient_id, if(rule = 'record', '', feature), rule, client_id
FROM ${patient_readings}
WHERE rule IS NOT NULL
