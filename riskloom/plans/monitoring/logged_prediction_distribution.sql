SELECT
    logged_at::DATE AS day, regexp_extract(message, 'Low|Medium|High') AS risk_level, count(*) AS predictions,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share, avg(right(message, 5)::DOUBLE) AS mean_probability
FROM ${parse_service_log}
WHERE regexp_full_match(message, 'Prediction made - Risk: (Low|Medium|High), Probability: \d\.\d{3}')
GROUP BY day, risk_level
