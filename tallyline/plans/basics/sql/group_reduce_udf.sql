SELECT product_id, quantity, count(*) AS sale_count
FROM sale_records
WHERE quantity IS NOT NULL
GROUP BY product_id, quantity
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, quantity) = 1
