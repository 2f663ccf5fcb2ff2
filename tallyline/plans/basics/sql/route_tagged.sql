SELECT 'top_seller' AS tag, product_id, quantity FROM sale_records WHERE quantity >= 1000
UNION ALL SELECT 'poor_seller', product_id, quantity FROM sale_records WHERE quantity <= 5
UNION ALL SELECT 'large_sale', product_id, quantity FROM sale_records WHERE quantity >= 90
