WITH texts AS (
    SELECT 'text' AS source, line FROM text_lines
    UNION ALL SELECT 'wineries', line FROM winery_lines
    UNION ALL SELECT 'products', product_name FROM sale_records
)
SELECT source, word, count(*) AS count
FROM (SELECT source, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM texts)
GROUP BY ALL
