SELECT coalesce(kind, '(none)') AS offer_type, count(DISTINCT product_id) AS products, count(*) AS sale_count,
    count(*) FILTER (quantity >= 90) / count(*) AS top_share, sum(unit_price * quantity)::DOUBLE AS revenue
FROM sale_records
LEFT JOIN (SELECT DISTINCT product_id, offer_type AS kind FROM offers WHERE offer_type IS NOT NULL) USING (product_id)
GROUP BY ALL
