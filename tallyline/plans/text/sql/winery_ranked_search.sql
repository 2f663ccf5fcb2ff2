WITH lines AS (
    SELECT *, regexp_extract_all(line, '[\p{L}\p{N}_'']+') AS words FROM winery_lines
), totals AS (
    SELECT count(*) AS r, avg(len(words)) AS a FROM lines
), postings AS (
    SELECT file_id, line_no, line, w, word, count(*)::DOUBLE AS t, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT file_id, line_no, line, len(words) AS w, unnest(words) AS word FROM lines)
    GROUP BY file_id, line_no, line, w, word
), terms AS (
    SELECT search, unnest(string_split(search, ' ')) AS word
    FROM (VALUES ('California oak'), ('dry plum cedar'), ('Reserve old vine'), ('sparkling honey pear')) AS s(search)
), scores AS (
    SELECT search, file_id, line_no, line,
        sum(ln(1 + (r - d + 0.5)::DOUBLE / (d + 0.5)) * 2.2 * t / (t + 1.2 * (0.25 + 0.75 * w / a))) AS score
    FROM postings JOIN terms USING (word), totals GROUP BY ALL
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 8) DESC, file_id, line_no) AS rank,
    file_id, line_no, line, score
FROM scores QUALIFY rank <= 20
