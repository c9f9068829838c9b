WITH spellings AS (
    SELECT feature, raw_text, count(*) AS exams, trim(raw_text, e' \t\r\n') AS bare
    FROM (SELECT ca, thal FROM exams) UNPIVOT (raw_text FOR feature IN (ca, thal))
    GROUP BY feature, raw_text
)
SELECT
    feature, raw_text, exams,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS parsed,
    try_cast(trunc(parsed) AS BIGINT) AS whole
FROM spellings
