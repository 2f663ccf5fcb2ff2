SELECT count(*) AS words, coalesce(sum(n), 0)::BIGINT AS total_length, min(n) AS min_length, max(n) AS max_length,
    avg(n) AS mean_length
FROM (SELECT length(unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+'))) AS n FROM text_lines)
