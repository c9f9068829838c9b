WITH ranked AS (
    SELECT *, scored_at::DATE AS day, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM ${usable_outcomes}
    WHERE data_split = 'test'
    WINDOW by_score AS (PARTITION BY model_name, scored_at::DATE ORDER BY probability)
)
SELECT
    model_name, day, count(*) AS records, avg(is_right) AS accuracy,
    (sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
        / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc,
    sum(sum(is_right)) OVER last_week / sum(count(*)) OVER last_week AS week_accuracy
FROM ranked
GROUP BY model_name, day
WINDOW last_week AS (PARTITION BY model_name ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
