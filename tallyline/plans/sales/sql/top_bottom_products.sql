WITH totals AS (
    SELECT product_name, sum(quantity)::BIGINT AS units
    FROM sale_records
    WHERE product_name IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT 'top' AS side, row_number() OVER (ORDER BY units DESC, product_name) AS rank, * FROM totals QUALIFY rank <= 20
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY units, product_name) AS rank, * FROM totals QUALIFY rank <= 20
