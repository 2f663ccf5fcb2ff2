WITH resent AS (
    SELECT unit_price * quantity AS revenue, count(*) - 1 AS extra,
        epoch_us(max(delivered_at)) - epoch_us(min(delivered_at)) AS microseconds
    FROM sale_records
    GROUP BY product_id, sold_at, product_name, unit_price, quantity
    HAVING extra > 0
)
SELECT
    CASE WHEN microseconds = 0 THEN 'same_delivery' WHEN microseconds <= 86400e6 THEN 'within_day'
        WHEN microseconds <= 7 * 86400e6 THEN 'within_week' ELSE 'later' END AS band,
    count(*) AS resent_sales, sum(extra)::BIGINT AS extra_rows, sum(revenue * extra)::DOUBLE AS extra_revenue
FROM resent
GROUP BY band
