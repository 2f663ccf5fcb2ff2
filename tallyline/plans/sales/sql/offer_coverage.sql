WITH sold AS (
    SELECT product_id, count(*) AS sales, count(*) FILTER (quantity >= 90) AS top_sales FROM sale_records GROUP BY ALL
), offered AS (
    SELECT product_id, count(*) AS listed FROM offers GROUP BY ALL
)
SELECT product_id, coalesce(sales, 0) AS sale_count, coalesce(top_sales, 0) AS top_sale_count,
    coalesce(listed, 0) AS offer_count,
    CASE WHEN listed IS NULL THEN 'sold_only' WHEN sales IS NULL THEN 'offered_only' ELSE 'sold_and_offered' END AS status
FROM sold FULL JOIN offered USING (product_id)
WHERE product_id IS NOT NULL
