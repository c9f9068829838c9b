-- One row per exam and column, the target included; the value is null where it is missing.
SELECT exam_id, source, severity, feature, value
FROM (SELECT *, target AS severity FROM ${exam_numbers})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(${features}), target))
