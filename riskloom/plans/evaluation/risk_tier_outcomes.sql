SELECT
    model_name, data_split,
    CASE WHEN probability < 0.3 THEN 'Low' WHEN probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, data_split) AS share,
    avg(probability) AS mean_probability,
    count(*) FILTER (actual IN (0, 1)) AS confirmed,
    count(*) FILTER (actual = 1) AS positives,
    positives / nullif(confirmed, 0) AS observed_rate
FROM scored_outcomes
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
GROUP BY model_name, data_split, risk_level
