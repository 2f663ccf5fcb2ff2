WITH stamped AS (
    SELECT *, try_strptime(regexp_extract(line, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS parsed
    FROM sale_feed
), dated AS (
    SELECT * EXCLUDE (parsed), if(year(parsed) > 0, parsed, NULL) AS sale_time FROM stamped
)
SELECT file_id, line_no, sale_time AS event_time FROM dated
