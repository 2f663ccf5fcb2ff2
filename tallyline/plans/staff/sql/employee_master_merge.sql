WITH older AS (
    SELECT emp_id, max(concat_ws(',', UNPACK(coalesce(COLUMNS(*), '')))) AS old_line FROM employees_first GROUP BY emp_id
), newer AS (
    SELECT emp_id, max(concat_ws(',', UNPACK(coalesce(COLUMNS(*), '')))) AS new_line FROM employees_second GROUP BY emp_id
)
SELECT emp_id,
    CASE WHEN old_line IS NULL THEN 'inserted' WHEN new_line IS NULL THEN 'kept'
        WHEN old_line = new_line THEN 'unchanged' ELSE 'updated' END AS action,
    coalesce(new_line, old_line) AS line
FROM older FULL JOIN newer USING (emp_id)
WHERE emp_id IS NOT NULL
