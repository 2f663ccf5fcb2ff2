WITH counts AS (
    SELECT file_id, word, count(*) AS n
    FROM (SELECT file_id, unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+')) AS word FROM text_lines)
    GROUP BY ALL
)
SELECT word, count(*) AS file_count, sum(n)::BIGINT AS occurrences,
    string_agg(file_id || ':' || n, ',' ORDER BY file_id) AS postings
FROM counts
GROUP BY word
