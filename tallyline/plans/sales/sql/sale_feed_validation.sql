WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
), stamped AS (
    SELECT *, try_strptime(regexp_extract(f[2], '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS parsed
    FROM feed
), judged AS (
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN len(f) < 5 THEN 'too_few_fields'
        WHEN len(f) > 5 THEN 'too_many_fields'
        WHEN f[1] = '' THEN 'missing_id'
        WHEN parsed IS NULL OR year(parsed) < 1 THEN 'bad_time'
        WHEN NOT regexp_full_match(f[4], ' *[+-]?[0-9]{1,10}(\.[0-9]{1,2})? *') THEN 'bad_price'
        WHEN NOT regexp_full_match(f[5], ' *[+-]?[0-9]{1,18} *') THEN 'bad_quantity'
        ELSE 'ok' END AS status
    FROM stamped
)
SELECT file_id, line_no, status, if(status = 'ok', parsed, NULL) AS sale_time,
    if(status = 'ok', TRY_CAST(f[4] AS DECIMAL(12, 2))::DOUBLE, NULL) AS unit_price,
    if(status = 'ok', TRY_CAST(f[5] AS BIGINT), NULL) AS quantity
FROM judged
