WITH actual AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
    WHERE word LIKE 'Company%' OR word LIKE 'Delhi%'
    GROUP BY word
), expected AS (
    SELECT unnest(['Company', 'Delhi']) AS word, 1::BIGINT AS count
)
SELECT 'missing' AS side, * FROM (FROM expected EXCEPT FROM actual)
UNION ALL
SELECT 'unexpected', * FROM (FROM actual EXCEPT FROM expected)
