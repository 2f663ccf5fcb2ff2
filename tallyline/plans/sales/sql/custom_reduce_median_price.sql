WITH usable AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY unit_price) AS at_or_below,
        sum(quantity) OVER (PARTITION BY product_id) AS total
    FROM sale_records
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
)
SELECT product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
    (min(unit_price) FILTER (2 * at_or_below >= total))::DOUBLE AS median_price
FROM usable
GROUP BY ALL
