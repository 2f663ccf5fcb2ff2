SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+')) AS word FROM text_lines)
GROUP BY word
