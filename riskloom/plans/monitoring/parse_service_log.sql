WITH matched AS (
    SELECT DISTINCT log_id, instance_id, regexp_extract(
        line_text,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([^ ]+) - ([A-Z]+) - (.*)$',
        ['stamp', 'logger', 'log_level', 'message']
    ) AS part
    FROM service_log
),
dated AS (
    SELECT
        log_id, instance_id,
        CASE WHEN part.stamp >= '0001' THEN try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S,%g') END AS logged_at,
        CASE WHEN logged_at IS NOT NULL THEN part END AS line,
        CASE WHEN regexp_full_match(line['message'], '[A-Z]+ /[^ ]* - \d{3}')
            THEN string_split(line['message'], ' ') END AS words
    FROM matched
)
SELECT
    log_id, instance_id,
    CASE
        WHEN logged_at IS NULL THEN 'unparsed'
        WHEN words IS NOT NULL THEN 'request'
        WHEN starts_with(line.message, 'Prediction made - ') THEN 'prediction'
        WHEN starts_with(line.message, 'Batch prediction completed - ') THEN 'batch'
        ELSE 'other'
    END AS kind,
    logged_at, line.logger, line.log_level, line.message,
    words[1] AS http_method, words[2] AS endpoint, words[4]::INT AS http_status
FROM dated
