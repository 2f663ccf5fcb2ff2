WITH stamped AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS parsed
    FROM sale_records
), dated AS (
    SELECT * EXCLUDE (parsed), if(year(parsed) > 0, parsed, NULL) AS sale_time FROM stamped
)
SELECT sold_at, strftime(sale_time, '%Y-%m-%dT%H:%M:%S') AS iso_time FROM dated
