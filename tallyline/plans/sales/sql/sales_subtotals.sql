WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), labelled AS (
    SELECT *, strftime(sale_time, '%Y-%m-%d') AS day,
        CASE WHEN quantity >= 1000 THEN 'top_seller' WHEN quantity <= 5 THEN 'poor_seller' ELSE 'regular' END AS kind,
        if(product_id IN (SELECT product_id FROM offers), 'yes', 'no') AS offered
    FROM timed
    WHERE quantity IS NOT NULL
)
SELECT coalesce(day, 'all') AS sale_day, coalesce(kind, 'all') AS tier, coalesce(offered, 'all') AS on_offer,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(unit_price * quantity)::DOUBLE AS revenue
FROM labelled
GROUP BY CUBE (day, kind, offered)
HAVING count(*) > 0
