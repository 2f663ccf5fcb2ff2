WITH sides AS (
    SELECT 1 AS a, unit_price, quantity FROM sale_records WHERE unit_price * quantity IS NOT NULL
    UNION ALL
    SELECT 0, try_cast(trim(f[4], ' ') AS DECIMAL(12, 2)), try_cast(trim(f[5], ' ') AS BIGINT)
    FROM (SELECT string_split(line, chr(9)) AS f FROM sale_feed)
    WHERE len(f) = 5 AND regexp_full_match(f[4], ' *[+-]?[0-9]{1,10}(\.[0-9]{1,2})? *')
        AND regexp_full_match(f[5], ' *[+-]?[0-9]{1,18} *')
), steps AS (
    SELECT measure, value, sum(a) OVER so_far AS below_a, sum(1 - a) OVER so_far AS below_b
    FROM (
        SELECT a, unnest(['unit_price', 'quantity', 'revenue']) AS measure,
            unnest([unit_price, quantity, unit_price * quantity]) AS value
        FROM sides
    )
    WINDOW so_far AS (PARTITION BY measure ORDER BY value)
), totals AS (
    SELECT unnest(['unit_price', 'quantity', 'revenue']) AS measure,
        count(*) FILTER (a = 1) AS archive_rows, count(*) FILTER (a = 0) AS feed_rows
    FROM sides
)
SELECT measure, archive_rows, feed_rows,
    abs(below_a * feed_rows - below_b * archive_rows) / nullif(archive_rows * feed_rows, 0) AS distance,
    if(distance IS NULL, NULL, value::DOUBLE) AS at_value,
    distance > 1.63 * sqrt(1 / nullif(archive_rows, 0) + 1 / nullif(feed_rows, 0)) AS drifted
FROM totals LEFT JOIN steps USING (measure)
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY distance DESC, value) = 1
