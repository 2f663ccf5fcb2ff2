WITH paged AS (
    SELECT product_id, discount, (row_number() OVER (PARTITION BY product_id ORDER BY discount) + 999) // 1000 AS page
    FROM offers
    WHERE discount IS NOT NULL
)
SELECT product_id, page, string_agg(discount::VARCHAR, ',' ORDER BY discount) AS discounts FROM paged GROUP BY ALL
