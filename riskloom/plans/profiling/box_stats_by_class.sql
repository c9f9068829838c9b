WITH readings AS (
    SELECT
        feature, (severity > 0)::INT AS target, value,
        quantile_cont(value, 0.25) OVER class AS q1,
        quantile_cont(value, 0.75) OVER class AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ${exam_readings}
    WHERE feature IN ${measures} AND value IS NOT NULL AND severity IS NOT NULL
    WINDOW class AS (PARTITION BY feature, severity > 0)
)
SELECT
    feature, target, count(*) AS n, q1, median(value) AS median, q3, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM readings
GROUP BY ALL
