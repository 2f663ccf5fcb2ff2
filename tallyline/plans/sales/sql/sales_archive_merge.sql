WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
), archived AS (
    SELECT product_id, sold_at, product_name, unit_price, quantity FROM sale_records
), added AS (
    SELECT nullif(f[1], ''), nullif(f[2], ''), nullif(f[3], ''), TRY_CAST(f[4] AS DECIMAL(12, 2)), TRY_CAST(f[5] AS BIGINT)
    FROM feed
    WHERE len(f) = 5 AND regexp_full_match(f[4], ' *[+-]?[0-9]{1,10}(\.[0-9]{1,2})? *')
        AND regexp_full_match(f[5], ' *[+-]?[0-9]{1,18} *')
    EXCEPT
    FROM archived
)
SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM (SELECT *, 'archive' AS origin FROM archived UNION ALL SELECT *, 'feed' FROM added)
