WITH dated AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS t,
        if(year(t) > 0, t, delivered_at)::DATE AS sale_date
    FROM sale_records
), aged AS (
    SELECT *, sale_date <= (max(delivered_at) OVER ())::DATE - 28 AS is_old FROM dated
)
SELECT 'summary' AS tier, sale_date, product_id, NULL::VARCHAR AS sold_at, count(*) AS sale_count,
    sum(quantity)::BIGINT AS units, sum(unit_price * quantity)::DOUBLE AS revenue
FROM aged WHERE is_old GROUP BY sale_date, product_id
UNION ALL
SELECT 'detail', sale_date, product_id, sold_at, 1, quantity, (unit_price * quantity)::DOUBLE FROM aged WHERE NOT is_old
