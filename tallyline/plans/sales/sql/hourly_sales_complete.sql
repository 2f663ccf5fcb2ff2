WITH stamped AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS parsed
    FROM sale_records
), windowed AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, if(year(parsed) > 0, parsed, delivered_at)) - to_minutes(unnest([0, 30])) AS window_start
    FROM stamped
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS count FROM windowed GROUP BY ALL
