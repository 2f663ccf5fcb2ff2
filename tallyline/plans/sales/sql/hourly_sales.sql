WITH timed AS (
    SELECT *, try_strptime(regexp_extract(line, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_feed
    WHERE year(sale_time) > 0
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, sale_time) - to_minutes(unnest([0, 30])) AS window_start FROM timed
)
SELECT strftime(w.window_start, '%Y-%m-%dT%H:%M:%S') AS window_start,
    strftime(w.window_start + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S') AS window_end, count(*) AS count
FROM windowed w
GROUP BY w.window_start
