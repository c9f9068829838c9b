SELECT
    source, feature, count(value) AS n, count(*) - count(value) AS missing, avg(value) AS mean,
    stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM ${exam_readings}
WHERE feature IN ${measures}
GROUP BY source, feature
