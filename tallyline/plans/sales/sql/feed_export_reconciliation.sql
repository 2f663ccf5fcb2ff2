WITH sales AS (
    SELECT f[2] AS sold_at, f[3] AS product_name, true AS in_feed
    FROM (SELECT string_split(line, chr(9)) AS f FROM sale_feed) WHERE len(f) = 5
    UNION ALL
    SELECT f[1], f[2], false FROM (SELECT string_split(line, ',') AS f FROM sale_export) WHERE len(f) = 4
)
SELECT sold_at, product_name, count(*) FILTER (in_feed) AS feed_lines, count(*) FILTER (NOT in_feed) AS export_lines
FROM sales
GROUP BY ALL
HAVING feed_lines != export_lines
