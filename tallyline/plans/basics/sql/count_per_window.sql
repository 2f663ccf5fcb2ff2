WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, sale_time) - to_minutes(unnest([0, 30])) AS window_start FROM timed
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS count FROM windowed GROUP BY ALL
