WITH paged AS (
    SELECT product_id, quantity, (row_number() OVER (PARTITION BY product_id ORDER BY quantity) + 999) // 1000 AS page
    FROM sale_records
    WHERE quantity IS NOT NULL
)
SELECT product_id, page, string_agg(quantity::VARCHAR, ',' ORDER BY quantity) AS quantities FROM paged GROUP BY ALL
