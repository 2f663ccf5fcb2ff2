WITH occurrences AS (
    SELECT unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+')) AS word FROM text_lines
)
SELECT count(*) AS line_count, (SELECT count(*) FROM occurrences) AS words,
    (SELECT coalesce(sum(length(word)), 0)::BIGINT FROM occurrences) AS word_lengths,
    count(*) FILTER (regexp_full_match(line, '[\t-\r\x{85}\p{Z}]*')) AS empty_lines
FROM text_lines
