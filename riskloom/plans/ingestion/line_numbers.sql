-- The lines that are neither blank nor overlong, with each field as a finite number or null.
WITH split AS (
    SELECT line_id, source, [trim(field, e' \t\r\n') FOR field IN string_split(line_text, ',')] AS fields
    FROM landed_lines
    WHERE trim(line_text, e' \t\r\n') <> ''
),
parsed AS (
    SELECT line_id, source, [
        CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
        FOR field IN fields
    ] AS v
    FROM split
    WHERE len(fields) <= 14
)
SELECT
    line_id, source, v[1] AS age, v[2] AS sex, v[3] AS cp, v[4] AS trestbps, v[5] AS chol, v[6] AS fbs,
    v[7] AS restecg, v[8] AS thalach, v[9] AS exang, v[10] AS oldpeak, v[11] AS slope, v[12] AS ca, v[13] AS thal,
    v[14] AS target
FROM parsed
