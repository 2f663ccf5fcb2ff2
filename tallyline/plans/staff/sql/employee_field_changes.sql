WITH older AS (
    FROM (SELECT DISTINCT * FROM employees_first) QUALIFY count(*) OVER (PARTITION BY emp_id) = 1
), newer AS (
    FROM (SELECT DISTINCT * FROM employees_second) QUALIFY count(*) OVER (PARTITION BY emp_id) = 1
)
SELECT emp_id, field, old_value, new_value
FROM (FROM older UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (emp_id)))))
JOIN (FROM newer UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (emp_id))))) USING (emp_id, field)
WHERE old_value IS DISTINCT FROM new_value
