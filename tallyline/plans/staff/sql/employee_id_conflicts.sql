SELECT emp_id, count(DISTINCT [first_name, last_name, birth_date]) AS people, count(*) AS row_count
FROM (FROM employees_first UNION ALL FROM employees_second)
WHERE emp_id IS NOT NULL
GROUP BY emp_id
HAVING people > 1
