SELECT unnest(['csv', 'json']) AS file_format, nullif(product_id, '') AS product_id, nullif(sold_at, '') AS sold_at,
    nullif(product_name, '') AS product_name, unit_price::DOUBLE AS unit_price, quantity, delivered_at
FROM sale_records
