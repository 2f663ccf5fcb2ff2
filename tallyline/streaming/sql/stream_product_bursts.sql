WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), paused AS (
    SELECT *, date_diff('second', lag(sale_time) OVER (PARTITION BY product_id ORDER BY sale_time), sale_time) AS pause
    FROM timed
    WHERE product_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY product_id ORDER BY sale_time) AS burst FROM paused
)
SELECT product_id, min(sale_time) AS first_sale_time, max(sale_time) AS last_sale_time, count(*) AS sale_count,
    sum(quantity)::BIGINT AS units
FROM numbered
GROUP BY product_id, burst
