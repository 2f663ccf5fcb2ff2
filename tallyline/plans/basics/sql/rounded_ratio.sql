SELECT product_id,
    sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(quantity)) // (2 * count(quantity))) / 100 AS units_per_sale
FROM sale_records
GROUP BY product_id
