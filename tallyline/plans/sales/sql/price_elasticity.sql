SELECT product_id, count(*) AS sale_count, regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM sale_records
WHERE product_id IS NOT NULL AND unit_price > 0 AND quantity > 0
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
