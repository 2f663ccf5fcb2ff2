WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
), valid AS (
    SELECT split_part(f[2], ' ', 1) AS day, f[3] AS product_name,
        TRY_CAST(f[4] AS DECIMAL(12, 2)) AS price, TRY_CAST(f[5] AS BIGINT) AS quantity
    FROM feed
    WHERE len(f) = 5 AND regexp_full_match(f[4], ' *[+-]?[0-9]{1,10}(\.[0-9]{1,2})? *')
        AND regexp_full_match(f[5], ' *[+-]?[0-9]{1,18} *')
)
SELECT if(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001', TRY_CAST(day AS DATE), NULL) AS sale_date,
    product_name, price::DOUBLE AS unit_price, quantity, (price * quantity)::DOUBLE AS revenue
FROM valid
