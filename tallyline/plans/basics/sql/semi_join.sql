SELECT product_id, offer_type, discount FROM offers WHERE product_id IN (SELECT product_id FROM sale_records)
