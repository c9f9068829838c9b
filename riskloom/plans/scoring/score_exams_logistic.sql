WITH terms AS (
    SELECT * FROM model_terms WHERE model_version = '1.0.0'
),
summed AS (
    SELECT
        exam_id, source, count(value) = count(*) AS complete,
        sum(weight * if(term_kind = 'scaled', (value - center) / spread, (value = center)::INT))
            + (SELECT sum(weight) FROM terms WHERE term_kind = 'intercept') AS log_odds
    FROM ${exam_readings} LEFT JOIN (SELECT * FROM terms WHERE term_kind <> 'intercept') USING (feature)
    WHERE feature IN ${measures} OR feature IN ${model_codes}
    GROUP BY exam_id, source
)
SELECT
    exam_id, source,
    CASE WHEN complete THEN 1 / (1 + exp(-log_odds)) END AS probability,
    (probability > 0.5)::INT AS prediction,
    CASE WHEN probability < 0.3 THEN 'Low' WHEN probability < 0.7 THEN 'Medium' WHEN complete THEN 'High' END
        AS risk_level
FROM summed
