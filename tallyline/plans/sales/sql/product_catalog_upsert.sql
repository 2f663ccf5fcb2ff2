WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
)
SELECT product_id, product_name, unit_price::DOUBLE AS unit_price,
    min(sale_time) OVER (PARTITION BY product_id) AS first_sale_time, sale_time AS last_sale_time
FROM timed
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_time DESC, unit_price DESC, product_name DESC) = 1
