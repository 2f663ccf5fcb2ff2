WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), gaps AS (
    SELECT lag(sale_time) OVER (ORDER BY sale_time) AS gap_start, sale_time AS gap_end FROM timed
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds FROM gaps WHERE gap_seconds > 3600
