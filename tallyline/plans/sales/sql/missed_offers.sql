WITH large AS (
    SELECT product_id, count(*) AS top_sale_count, ltrim(trim(product_id, ' '), '0') AS plain_id
    FROM sale_records ANTI JOIN offers USING (product_id)
    WHERE quantity >= 90
    GROUP BY product_id
)
SELECT large.product_id, min(offers.product_id) AS offered_id, top_sale_count
FROM large JOIN offers ON plain_id = ltrim(trim(offers.product_id, ' '), '0')
WHERE plain_id != ''
GROUP BY ALL
