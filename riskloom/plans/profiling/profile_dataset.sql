WITH figures AS (
    SELECT
        count(*) AS samples, avg(target) AS prevalence, min(age) AS youngest, max(age) AS oldest, avg(age) AS mean_age,
        coalesce(sum(13 - list_count([*COLUMNS(${features})])), 0)
            + 2 * count(*) - count(target) - count(source) AS gaps,
        count(*) FILTER (chol > 240) AS high_chol, count(*) FILTER (trestbps > 140) AS high_bp
    FROM cohort
)
SELECT unnest([
    ('overview', 'samples', samples::DOUBLE, NULL::VARCHAR),
    ('overview', 'columns', 15, NULL),
    ('balance', 'prevalence', prevalence,
        CASE prevalence BETWEEN 0.4 AND 0.6 WHEN true THEN 'Well balanced' WHEN false THEN 'Imbalanced' END),
    ('missing', 'total', gaps, if(gaps = 0, 'Complete', 'Incomplete')),
    ('types', 'numeric', 14, NULL),
    ('types', 'text', 1, NULL),
    ('age', 'min', youngest, NULL),
    ('age', 'max', oldest, NULL),
    ('age', 'mean', mean_age, NULL),
    ('cholesterol', 'count', high_chol, NULL),
    ('cholesterol', 'share', high_chol / nullif(samples, 0), NULL),
    ('pressure', 'count', high_bp, NULL),
    ('pressure', 'share', high_bp / nullif(samples, 0), NULL)
]::STRUCT(section VARCHAR, item VARCHAR, amount DOUBLE, status VARCHAR)[], recursive := true)
FROM figures
