SELECT file_id, line_no, symbol, count(*) AS count
FROM (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[^\x00-\x7f]')) AS symbol FROM winery_lines)
GROUP BY ALL
