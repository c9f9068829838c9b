-- The patients of valid requests with the served model's decision.
WITH terms AS (
    SELECT * FROM model_terms WHERE model_version = '1.0.0'
),
summed AS (
    SELECT
        request_id, client_id, received_at, endpoint, patient_id, batch_size,
        sum(weight * if(term_kind = 'scaled', (value - center) / spread, (value = center)::INT))
            + (SELECT sum(weight) FROM terms WHERE term_kind = 'intercept') AS log_odds
    FROM ${accepted_readings} JOIN terms USING (feature)
    WHERE term_kind <> 'intercept'
    GROUP BY request_id, client_id, received_at, endpoint, patient_id, batch_size
)
SELECT
    * EXCLUDE (log_odds),
    1 / (1 + exp(-log_odds)) AS probability,
    (probability > 0.5)::INT AS prediction,
    CASE WHEN probability < 0.3 THEN 'Low' WHEN probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level
FROM summed
