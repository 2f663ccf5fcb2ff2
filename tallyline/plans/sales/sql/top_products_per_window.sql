WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, sale_time) - to_minutes(unnest([0, 30])) AS window_start FROM timed
), totals AS (
    SELECT window_start, product_id, sum(quantity)::BIGINT AS units
    FROM windowed WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id) AS rank,
    product_id, units
FROM totals
QUALIFY rank <= 3
