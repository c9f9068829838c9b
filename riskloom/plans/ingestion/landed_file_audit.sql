WITH shaped AS (
    SELECT *, if(trim(line_text, e' \t\r\n') <> '', len(string_split(line_text, ',')), 0) AS width FROM landed_lines
),
taken AS (
    SELECT line_id, 13 - list_count([*COLUMNS(${features})]) AS gaps, (target IS NULL)::INT AS unlabelled
    FROM ${line_numbers}
)
SELECT
    source, file_name, landed_at,
    count(*) AS lines,
    count(*) FILTER (width = 0) AS blank_lines,
    count(*) FILTER (width BETWEEN 1 AND 13) AS short_lines,
    count(*) FILTER (width = 14) AS full_lines,
    count(*) FILTER (width > 14) AS overlong_lines,
    coalesce(sum(gaps + unlabelled), 0)::BIGINT AS missing_cells,
    coalesce(sum(unlabelled), 0)::BIGINT AS unlabelled_lines
FROM shaped LEFT JOIN taken USING (line_id)
GROUP BY source, file_name, landed_at
