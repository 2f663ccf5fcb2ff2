WITH counts AS (
    SELECT file_id, word, count(*) AS count
    FROM (SELECT file_id, unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+')) AS word FROM text_lines)
    GROUP BY ALL
), scored AS (
    SELECT *, count * ln((SELECT count(DISTINCT file_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY round(score, 8) DESC, word) AS rank, word, count, score
FROM scored
WHERE score > 0
QUALIFY rank <= 5
