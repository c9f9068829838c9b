SELECT
    exam_id, feature, source, value AS reading, if(value < lower_bound, 'low', 'high') AS side,
    if(value < lower_bound, lower_bound, upper_bound) AS crossed_bound
FROM ${exam_readings} JOIN ${measure_fences} USING (feature)
WHERE value NOT BETWEEN lower_bound AND upper_bound
