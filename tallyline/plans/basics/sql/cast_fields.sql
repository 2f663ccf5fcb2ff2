WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
)
SELECT file_id, line_no,
    if(regexp_full_match(f[4], ' *[+-]?[0-9]{1,10}(\.[0-9]{1,2})? *'), TRY_CAST(f[4] AS DOUBLE), NULL) AS unit_price,
    if(regexp_full_match(f[5], ' *[+-]?[0-9]{1,18} *'), TRY_CAST(f[5] AS BIGINT), NULL) AS quantity
FROM feed
