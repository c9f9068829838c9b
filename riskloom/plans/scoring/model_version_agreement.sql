WITH readings AS (
    SELECT * FROM (SELECT *, 0 AS intercept FROM cohort) UNPIVOT (value FOR input IN (COLUMNS(${features}), intercept))
),
scores AS (
    SELECT
        record_id, target, model_version,
        sum(weight * CASE term_kind
            WHEN 'scaled' THEN (value - center) / spread WHEN 'indicator' THEN (value = center)::INT ELSE 1
        END) AS log_odds,
        1 / (1 + exp(-log_odds)) AS probability,
        CASE WHEN probability < 0.3 THEN 'Low' WHEN probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk
    FROM readings JOIN model_terms ON input = if(term_kind = 'intercept', term_kind, feature)
    GROUP BY record_id, target, model_version
)
SELECT
    other.model_version, served.risk AS served_risk, other.risk AS other_risk, count(*) AS records,
    count(*) FILTER (target = 1) AS positives,
    count(*) FILTER ((served.probability > 0.5) <> (other.probability > 0.5)) AS flipped,
    avg(abs(served.probability - other.probability)) AS mean_abs_change
FROM scores AS served JOIN scores AS other USING (record_id, target)
WHERE served.model_version = '1.0.0' AND other.model_version <> '1.0.0'
GROUP BY ALL
