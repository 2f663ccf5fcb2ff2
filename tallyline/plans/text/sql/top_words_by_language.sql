WITH counts AS (
    SELECT lang, word, count(*) AS count
    FROM (SELECT lang, unnest(regexp_extract_all(text, '[\p{L}\p{N}_'']+')) AS word FROM documents WHERE lang IS NOT NULL)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS rank, word, count,
    count / sum(count) OVER (PARTITION BY lang) AS share
FROM counts
QUALIFY rank <= 100
