SELECT
    source,
    count(*) AS exams,
    sum(14 - list_count([*COLUMNS(${features}), target]))::BIGINT AS missing_cells,
    avg((target > 0)::INT) AS prevalence,
    CASE prevalence BETWEEN 0.4 AND 0.6 WHEN true THEN 'Well balanced' WHEN false THEN 'Imbalanced' END AS balance,
    min(age) AS age_min, max(age) AS age_max, avg(age) AS age_mean,
    count(*) FILTER (chol > 240) AS high_chol, high_chol / count(*) AS high_chol_share,
    count(*) FILTER (trestbps > 140) AS high_bp, high_bp / count(*) AS high_bp_share
FROM ${exam_numbers}
GROUP BY source
