SELECT term, count(line) AS hit_lines, count(DISTINCT file_id) AS hit_files,
    coalesce(sum(len(string_split(line, term)) - 1), 0)::BIGINT AS mentions
FROM (SELECT unnest(['California', 'california', 'St.', 'Reserve (old vine)', '100%', 'rosé', '.*']) AS term)
LEFT JOIN winery_lines ON contains(line, term)
GROUP BY term
