WITH steps AS (
    SELECT model_name, data_split, probability AS threshold, sum(actual) AS ill, sum(1 - actual) AS healthy
    FROM ${usable_outcomes}
    GROUP BY ALL
),
corners AS (
    SELECT model_name, data_split, threshold, sum(ill) OVER falling AS tp, sum(healthy) OVER falling AS fp
    FROM steps
    WINDOW falling AS (PARTITION BY model_name, data_split ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR [ill, healthy] IS DISTINCT FROM lead([ill, healthy]) OVER falling
    UNION ALL
    SELECT DISTINCT model_name, data_split, NULL, 0, 0 FROM steps
)
SELECT
    model_name, data_split, row_number() OVER (curve ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, threshold,
    tp::BIGINT AS tp, fp::BIGINT AS fp,
    tp / nullif(max(tp) OVER curve, 0) AS tpr, fp / nullif(max(fp) OVER curve, 0) AS fpr
FROM corners
WINDOW curve AS (PARTITION BY model_name, data_split)
