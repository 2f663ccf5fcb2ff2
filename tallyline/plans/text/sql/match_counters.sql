SELECT count(*) FILTER (word LIKE 'Company%' OR word LIKE 'Delhi%') AS matched,
    count(*) FILTER (word NOT LIKE 'Company%' AND word NOT LIKE 'Delhi%') AS unmatched
FROM (SELECT DISTINCT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
