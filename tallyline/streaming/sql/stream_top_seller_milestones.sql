WITH totals AS (
    SELECT product_id, delivered_at, (sum(quantity) OVER so_far)::BIGINT AS units, count(*) OVER so_far AS sale_count
    FROM sale_records
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    WINDOW so_far AS (PARTITION BY product_id ORDER BY delivered_at)
)
FROM totals WHERE units >= 1000 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY delivered_at) = 1
