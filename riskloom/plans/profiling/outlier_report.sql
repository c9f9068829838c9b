SELECT
    feature, q1, q3, lower_bound, upper_bound,
    count(*) FILTER (value NOT BETWEEN lower_bound AND upper_bound) AS outliers,
    100 * outliers / nullif(count(exam_id), 0) AS outlier_pct
FROM ${measure_fences} LEFT JOIN ${exam_readings} USING (feature)
GROUP BY feature, q1, q3, lower_bound, upper_bound
