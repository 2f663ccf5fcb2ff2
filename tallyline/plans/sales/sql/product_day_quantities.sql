WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
)
SELECT product_id, sale_time::DATE AS sale_date, count(quantity) AS value_count,
    coalesce(string_agg(quantity::VARCHAR, ',' ORDER BY quantity), '') AS quantities
FROM timed
GROUP BY ALL
