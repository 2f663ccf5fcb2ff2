SELECT product_id, offer_type, discount, rank() OVER (ORDER BY discount DESC) - 1 AS better_offers
FROM offers
WHERE discount BETWEEN 1 AND 100
