SELECT file_id, line_no, nullif(regexp_extract(line, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}'), '') AS time_text
FROM sale_feed
