WITH RECURSIVE walk AS (
    SELECT
        record_id, [*COLUMNS(${features})] AS v,
        unnest((SELECT list(node_id) FROM forest_nodes WHERE is_root)) AS node_id
    FROM cohort
    UNION ALL
    SELECT record_id, v, if(v[list_position(${features}, feature)] <= threshold, left_id, right_id)
    FROM walk JOIN forest_nodes USING (node_id)
    WHERE feature IS NOT NULL
)
SELECT
    record_id,
    avg(positive_share) AS probability,
    (probability > 0.5)::INT AS prediction,
    CASE WHEN probability < 0.3 THEN 'Low' WHEN probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level
FROM walk JOIN forest_nodes USING (node_id)
WHERE feature IS NULL
GROUP BY record_id
