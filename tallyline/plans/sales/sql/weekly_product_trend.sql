WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), weekly AS (
    SELECT product_id, date_trunc('week', sale_time)::DATE AS week_start, sum(unit_price * quantity) AS amount
    FROM timed
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT w.product_id, w.week_start, w.amount::DOUBLE AS revenue, p.amount::DOUBLE AS previous_revenue,
    (sum(w.amount) OVER (PARTITION BY w.product_id ORDER BY w.week_start))::DOUBLE AS running_revenue,
    rank() OVER (PARTITION BY w.week_start ORDER BY w.amount DESC) AS week_rank
FROM weekly w LEFT JOIN weekly p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
