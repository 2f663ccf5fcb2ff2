WITH products AS (
    SELECT product_id, sum(unit_price * quantity) AS amount
    FROM sale_records WHERE product_id IS NOT NULL GROUP BY ALL HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank, sum(amount) OVER best_first AS running, sum(amount) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS revenue, rank, running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN running - amount < 0.80 * total THEN 'A' WHEN running - amount < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
