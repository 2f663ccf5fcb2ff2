WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
), valid AS (
    SELECT f[3] AS product_name, TRY_CAST(f[-1] AS BIGINT) AS quantity
    FROM feed
    WHERE len(f) >= 5 AND regexp_full_match(f[-1], ' *[+-]?[0-9]{1,18} *')
)
SELECT 'top_seller' AS tag, product_name FROM valid WHERE quantity >= 1000
UNION ALL
SELECT 'poor_seller', product_name FROM valid WHERE quantity <= 5
