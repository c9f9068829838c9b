WITH named AS (
    SELECT *, MAP {'missing': 'missing', 'fractional': 'type', 'below': 'range', 'above': 'range'}[verdict] AS rule
    FROM ${exam_verdicts}
)
SELECT
    exam_id, source, count(rule) = 0 AS is_valid,
    coalesce(list(feature || ':' || rule ORDER BY ordinal) FILTER (rule IS NOT NULL), []) AS violations
FROM named
GROUP BY exam_id, source
