SELECT product_id, offer_type, discount FROM offers
