WITH logged AS (
    SELECT logged_at::DATE AS day, regexp_extract_all(message, '\d+')::BIGINT[] AS figures
    FROM ${parse_service_log}
    WHERE regexp_full_match(message, 'Batch prediction completed - Total: \d{1,18}, Positive: \d{1,18}')
)
SELECT
    day, count(*) AS batches, sum(figures[1])::BIGINT AS patients, max(figures[1]) AS largest_batch,
    sum(figures[2])::BIGINT AS positives, positives / nullif(patients, 0) AS positive_share
FROM logged
GROUP BY day
