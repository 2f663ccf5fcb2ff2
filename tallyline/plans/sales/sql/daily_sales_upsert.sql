WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
)
SELECT sale_time::DATE AS sale_date, product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
    sum(unit_price * quantity)::DOUBLE AS revenue, max(delivered_at) AS last_delivered_at
FROM timed
WHERE product_id IS NOT NULL
GROUP BY ALL
