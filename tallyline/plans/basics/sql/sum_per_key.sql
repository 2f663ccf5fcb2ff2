SELECT product_name, sum(unit_price * quantity)::DOUBLE AS revenue FROM sale_records GROUP BY product_name
