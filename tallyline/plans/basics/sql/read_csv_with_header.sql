SELECT nullif(COLUMNS(*), '') FROM employees_first
