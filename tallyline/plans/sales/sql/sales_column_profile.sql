WITH cells AS (
    SELECT 'product_id' AS column_name, product_id AS value, NULL::DECIMAL(38, 2) AS number FROM sale_records
    UNION ALL SELECT 'sold_at', sold_at, NULL FROM sale_records
    UNION ALL SELECT 'product_name', product_name, NULL FROM sale_records
    UNION ALL SELECT 'unit_price', unit_price::VARCHAR, unit_price FROM sale_records
    UNION ALL SELECT 'quantity', quantity::VARCHAR, quantity FROM sale_records
), counts AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL SELECT unnest(['product_id', 'sold_at', 'product_name', 'unit_price', 'quantity']), NULL, NULL, 0
)
SELECT column_name, sum(n)::BIGINT AS row_count, (sum(n) FILTER (value IS NULL))::BIGINT AS null_count,
    count(value) AS distinct_count, first(value ORDER BY value IS NULL, n DESC, number, value) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
