WITH stamped AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS parsed
    FROM sale_records
), dated AS (
    SELECT * EXCLUDE (parsed), if(year(parsed) > 0, parsed, NULL) AS sale_time FROM stamped
), timed AS (
    FROM dated WHERE product_id IS NOT NULL AND delivered_at BETWEEN sale_time AND sale_time + INTERVAL 2 HOUR
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, sale_time) - to_minutes(unnest([0, 30])) AS window_start FROM timed
)
SELECT window_start, product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units
FROM windowed
WHERE window_start + INTERVAL 3 HOUR <= (SELECT max(sale_time) FROM timed)
GROUP BY ALL
