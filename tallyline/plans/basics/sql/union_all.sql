FROM employees_first UNION ALL FROM employees_second
