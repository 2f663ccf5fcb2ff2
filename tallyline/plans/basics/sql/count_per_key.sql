SELECT product_id, count(*) AS count FROM sale_records GROUP BY product_id
