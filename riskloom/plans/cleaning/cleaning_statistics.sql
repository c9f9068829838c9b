SELECT
    count(*) FILTER (feature = 'target') AS rows_in,
    count(*) - count(value) AS missing_before,
    count(*) FILTER (feature = 'target' AND value IS NULL) AS rows_dropped,
    rows_in - rows_dropped AS rows_out,
    count(*) FILTER (value IS NULL AND severity IS NOT NULL) AS cells_filled,
    count(*) FILTER (feature = 'target' AND value > 0) AS positives,
    rows_out - positives AS negatives,
    positives / nullif(rows_out, 0) AS positive_share
FROM ${exam_readings}
