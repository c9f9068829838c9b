WITH sizes AS (
    SELECT
        count(*) AS everyone, count(*) FILTER (target = 1) AS ill, (everyone + 4) // 5 AS tested,
        (2 * tested * ill + everyone) // greatest(2 * everyone, 1) AS tested_ill
    FROM cohort
),
cells AS (
    SELECT 'test' AS data_split, 1 AS target, tested_ill AS records, tested AS split_size FROM sizes
    UNION ALL SELECT 'test', 0, tested - tested_ill, tested FROM sizes
    UNION ALL SELECT 'train', 1, ill - tested_ill, everyone - tested FROM sizes
    UNION ALL SELECT 'train', 0, everyone - tested - ill + tested_ill, everyone - tested FROM sizes
)
SELECT *, records / nullif(split_size, 0) AS share FROM cells
