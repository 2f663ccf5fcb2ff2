SELECT file_id, line_no, unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+')) AS word FROM text_lines
