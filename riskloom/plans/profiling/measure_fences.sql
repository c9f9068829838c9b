-- Each measure's quartiles and the bounds beyond which a value is an outlier.
SELECT column_name AS feature, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM ${describe_columns}
WHERE column_name IN ${measures}
