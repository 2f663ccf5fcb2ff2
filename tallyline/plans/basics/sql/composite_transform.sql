SELECT file_id, word, count(*) AS count
FROM (SELECT file_id, unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+')) AS word FROM winery_lines)
GROUP BY ALL
