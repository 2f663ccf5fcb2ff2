SELECT DISTINCT product_id, sold_at, product_name, unit_price::DOUBLE AS unit_price, quantity FROM sale_records
