SELECT file_id, line_no, regexp_replace(line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS stripped,
    length(stripped) AS length, stripped = '' AS is_blank
FROM text_lines
