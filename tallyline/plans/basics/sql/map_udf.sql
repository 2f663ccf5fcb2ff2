SELECT product_id, nfc_normalize(product_name) AS composed_name FROM sale_records
