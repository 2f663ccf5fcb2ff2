WITH pairs AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT regexp_extract_all(line, '[\p{L}\p{N}_'']+') AS words FROM text_lines)
    WHERE len(words) > 1
)
SELECT *, count * sum(count) OVER ()
    / (sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT *, count(*) AS count FROM pairs GROUP BY ALL)
QUALIFY count >= 5
