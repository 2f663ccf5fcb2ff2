FROM (FROM employees_first UNION ALL FROM employees_second) WHERE gender = 'M' AND join_month_short = 'Jan'
