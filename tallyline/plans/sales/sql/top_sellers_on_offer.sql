WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
)
SELECT f[1] AS product_id, f[3] AS product_name
FROM feed
WHERE len(f) >= 5 AND regexp_full_match(f[-1], ' *[+-]?[0-9]{1,18} *') AND TRY_CAST(f[-1] AS BIGINT) >= 90
    AND f[1] != '' AND f[1] IN (SELECT product_id FROM offers)
