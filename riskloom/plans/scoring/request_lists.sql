-- Each request once with its list of patients, which is null if the body has the wrong shape.
-- DuckDB's parser lets trailing commas, NaN and Infinity pass, so these are looked for outside of strings.
WITH documents AS (
    SELECT
        *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN body END AS document
    FROM (SELECT DISTINCT * FROM score_requests)
),
batches AS (
    SELECT *, (SELECT last(value ORDER BY id) FROM json_each(document) WHERE key = 'patients') AS batch FROM documents
)
SELECT
    request_id, client_id, received_at, endpoint,
    CASE
        WHEN endpoint = '/predict' AND document IS NOT NULL THEN [document::JSON]
        WHEN endpoint = '/predict/batch' AND json_type(batch) = 'ARRAY' THEN json_extract(batch, '$[*]')
    END AS patients
FROM batches
