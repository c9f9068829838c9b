-- The exams with every feature and the target as a finite number or null.
WITH spellings AS (
    SELECT DISTINCT raw_text, parsed FROM ${text_code_coercion_audit}
),
numbers AS (
    SELECT exams.* REPLACE (vessels.parsed AS ca, scans.parsed AS thal)
    FROM exams
    LEFT JOIN spellings AS vessels ON vessels.raw_text = exams.ca
    LEFT JOIN spellings AS scans ON scans.raw_text = exams.thal
)
SELECT
    exam_id, source,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (exam_id, source))) THEN COLUMNS(* EXCLUDE (exam_id, source)) END
FROM numbers
