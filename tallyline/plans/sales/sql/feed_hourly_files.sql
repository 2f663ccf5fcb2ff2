WITH timed AS (
    SELECT *, try_strptime(regexp_extract(line, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS t,
        coalesce(year(t) <= 0, true) AS untimed
    FROM sale_feed
)
SELECT file_id, line_no, date_trunc('hour', if(untimed, TIMESTAMP '2024-04-01 06:10:00', t)) AS hour_start, untimed, line
FROM timed
