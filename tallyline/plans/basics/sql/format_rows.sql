SELECT concat(product_id, chr(9), sold_at, chr(9), product_name, chr(9), unit_price, chr(9), quantity) AS line
FROM sale_records
