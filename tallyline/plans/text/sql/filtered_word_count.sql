SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
WHERE word LIKE 'Company%' OR word LIKE 'Delhi%'
GROUP BY word
