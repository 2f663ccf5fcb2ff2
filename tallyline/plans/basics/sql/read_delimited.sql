-- An unquoted file cannot hold a tab or a line feed inside a field.
SELECT nullif(product_id, '') AS product_id, nullif(regexp_replace(offer_type, '[\t\n]', ' ', 'g'), '') AS offer_type,
    discount
FROM offers
WHERE regexp_matches(product_id, '[\t\n]') IS NOT TRUE
