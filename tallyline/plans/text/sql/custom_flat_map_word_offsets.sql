WITH cut AS (
    SELECT file_id, line_no, regexp_extract_all(line, '[\p{L}\p{N}_'']+|[^\p{L}\p{N}_'']+') AS pieces FROM text_lines
), pieces AS (
    SELECT file_id, line_no, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place FROM cut
)
SELECT file_id, line_no,
    (sum(length(word)) OVER (PARTITION BY file_id, line_no ORDER BY place) - length(word))::BIGINT AS char_offset, word
FROM pieces
QUALIFY length(word) >= 10 AND regexp_full_match(word, '[\p{L}\p{N}_'']+')
