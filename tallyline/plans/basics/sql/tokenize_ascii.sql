SELECT file_id, line_no, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
