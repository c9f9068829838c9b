-- ROC-AUC is the Mann-Whitney statistic over mid-ranks.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM ${usable_outcomes}
    WINDOW by_score AS (PARTITION BY model_name, data_split ORDER BY probability)
)
SELECT
    model_name, data_split, count(*) AS records, sum(actual)::BIGINT AS positives, avg(is_right) AS accuracy,
    coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision_score,
    coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
    coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1,
    (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * (records - positives), 0) AS roc_auc
FROM ranked
GROUP BY model_name, data_split
