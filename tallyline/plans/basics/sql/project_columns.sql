SELECT emp_id, name_prefix, first_name, middle_initial, last_name, email
FROM (FROM employees_first UNION ALL FROM employees_second)
