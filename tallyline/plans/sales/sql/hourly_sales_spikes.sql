WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, sale_time) - to_minutes(unnest([0, 30])) AS window_start FROM timed
), grid AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 30 MINUTE)) AS window_start FROM windowed
), counts AS (
    SELECT window_start, count(sale_time) AS sale_count FROM grid LEFT JOIN windowed USING (window_start) GROUP BY ALL
), earlier AS (
    SELECT later AS window_start, sum(sale_count) AS week_total
    FROM (SELECT window_start + to_days(unnest([1, 2, 3, 4, 5, 6, 7])) AS later, sale_count FROM counts)
    GROUP BY later
    HAVING count(*) = 7
)
SELECT window_start, sale_count, week_total / 7 AS baseline,
    coalesce(sale_count > 0 AND 7 * sale_count >= 3 * week_total, false) AS is_spike
FROM counts LEFT JOIN earlier USING (window_start)
