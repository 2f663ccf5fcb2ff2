WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
)
SELECT strftime(opens, '%Y-%m-%dT%H:%M:%S') AS window_start,
    strftime(opens + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%S') AS window_end, count(*) AS count
FROM (SELECT date_trunc('hour', sale_time) - to_hours(unnest(range(24))) AS opens FROM timed)
GROUP BY opens
