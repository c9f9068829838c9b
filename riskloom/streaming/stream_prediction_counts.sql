SELECT
    received_at::DATE AS day, endpoint, prediction, count(*) AS predictions,
    (sum(count(*)) OVER (PARTITION BY endpoint, prediction ORDER BY day))::BIGINT AS running_total
FROM ${scored_patients}
GROUP BY day, endpoint, prediction
