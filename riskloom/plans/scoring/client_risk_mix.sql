SELECT
    requests.client_id,
    count(DISTINCT request_id) AS requests,
    count(*) FILTER (patient_id = 1) AS accepted,
    count(patient_id) AS patients,
    count(*) FILTER (risk_level = 'Low') AS low_risk,
    count(*) FILTER (risk_level = 'Medium') AS medium_risk,
    count(*) FILTER (risk_level = 'High') AS high_risk,
    count(*) FILTER (prediction = 1) AS positives,
    avg(probability) AS mean_probability
FROM (SELECT DISTINCT request_id, client_id FROM score_requests) AS requests
LEFT JOIN ${scored_patients} USING (request_id)
GROUP BY requests.client_id
