WITH shown AS (
    SELECT file_id, line_no, line, contains(line, 'Delhi') AS is_match
    FROM text_lines
    QUALIFY bool_or(is_match) OVER (PARTITION BY file_id ORDER BY line_no RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), numbered AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS passage FROM shown
)
SELECT file_id, line_no, line, is_match, min(line_no) OVER (PARTITION BY file_id, passage) AS passage_start FROM numbered
