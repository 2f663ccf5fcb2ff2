SELECT product_id, product_name FROM sale_records WHERE quantity >= 90
