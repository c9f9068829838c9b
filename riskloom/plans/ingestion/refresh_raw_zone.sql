SELECT line_id, source, file_name, landed_at, line_no, line_text
FROM landed_lines
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source, file_name)
