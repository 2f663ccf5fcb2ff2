SELECT product_id, to_json({'product_id': product_id, 'discount': discount})::VARCHAR AS record FROM offers
