WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), prices AS (
    SELECT product_id, sale_time, max(unit_price) AS price
    FROM timed
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM prices QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY sale_time)
)
SELECT product_id, sale_time AS valid_from,
    lead(sale_time) OVER (PARTITION BY product_id ORDER BY sale_time) AS valid_to, price::DOUBLE AS unit_price
FROM changes
