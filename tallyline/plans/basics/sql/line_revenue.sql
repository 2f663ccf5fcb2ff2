SELECT product_id, (unit_price * quantity)::DOUBLE AS revenue FROM sale_records
