SELECT 'top_seller' AS tag, product_name, quantity FROM sale_records WHERE quantity >= 1000
UNION ALL
SELECT 'poor_seller', product_name, quantity FROM sale_records WHERE quantity <= 5
