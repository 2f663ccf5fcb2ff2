WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0 AND product_id IS NOT NULL
), prices AS (
    SELECT product_id, sale_time, max(unit_price) AS price FROM timed WHERE unit_price != 0 GROUP BY ALL
), unpriced AS (
    SELECT product_id, sale_time, count(*) AS sale_count, sum(quantity)::BIGINT AS units
    FROM timed
    WHERE unit_price IS NULL OR unit_price = 0
    GROUP BY ALL
)
SELECT unpriced.*, price::DOUBLE AS unit_price, (price * units)::DOUBLE AS missed_revenue
FROM unpriced ASOF LEFT JOIN prices USING (product_id, sale_time)
