SELECT word, count(*) AS sale_count, count(DISTINCT product_id) AS products, sum(unit_price * quantity)::DOUBLE AS revenue
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(product_name, '[\p{L}\p{N}_'']+'))) AS word FROM sale_records)
GROUP BY word
