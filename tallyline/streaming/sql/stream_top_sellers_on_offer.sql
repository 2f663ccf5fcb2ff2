SELECT product_id, product_name, sold_at, quantity
FROM sale_records
WHERE quantity >= 90 AND product_id != '' AND product_id IN (SELECT product_id FROM offers)
