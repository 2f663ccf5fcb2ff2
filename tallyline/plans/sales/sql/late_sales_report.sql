WITH stamped AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS parsed
    FROM sale_records
), dated AS (
    SELECT * EXCLUDE (parsed), if(year(parsed) > 0, parsed, NULL) AS sale_time FROM stamped
), delays AS (
    SELECT delivered_at, date_diff('second', sale_time, date_trunc('second', delivered_at)) AS delay FROM dated
)
SELECT delivered_at::DATE AS delivery_date,
    CASE WHEN delay IS NULL THEN 'untimed' WHEN delay < 0 THEN 'early' WHEN delay <= 3600 THEN 'within_hour'
        WHEN delay <= 86400 THEN 'within_day' ELSE 'later' END AS band,
    count(*) AS sale_count, max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
