WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
)
SELECT file_id, line_no, f[1] AS product_id,
    try_strptime(regexp_extract(f[2], '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS sale_time,
    f[3] AS product_name, TRY_CAST(f[4] AS DECIMAL(12, 2))::DOUBLE AS unit_price, TRY_CAST(f[5] AS BIGINT) AS quantity
FROM feed
WHERE len(f) = 5 AND product_id != '' AND year(sale_time) > 0
    AND regexp_full_match(f[4], ' *[+-]?[0-9]{1,10}(\.[0-9]{1,2})? *')
    AND regexp_full_match(f[5], ' *[+-]?[0-9]{1,18} *')
