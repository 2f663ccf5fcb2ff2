WITH timed AS (
    SELECT *, try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time
    FROM sale_records
    WHERE year(sale_time) > 0
), best AS (
    SELECT product_id, max(discount) AS percentage FROM offers WHERE discount BETWEEN 1 AND 100 GROUP BY ALL
)
SELECT sale_time::DATE AS sale_date, count(percentage) AS discounted_sales,
    sum(unit_price * quantity)::DOUBLE AS gross_revenue,
    sum(unit_price * quantity * (100 - coalesce(percentage, 0)) * 0.01)::DOUBLE AS net_revenue
FROM timed LEFT JOIN best USING (product_id)
WHERE unit_price IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
