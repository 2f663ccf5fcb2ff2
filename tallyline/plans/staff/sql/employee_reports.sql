WITH staff AS (
    FROM employees_first UNION ALL FROM employees_second
), lines AS (
    SELECT gender, join_month_short, concat_ws(',', UNPACK(coalesce(COLUMNS(*), ''))) AS line FROM staff
)
SELECT 'all' AS report, line FROM lines
UNION ALL SELECT 'gender_month', line FROM lines WHERE gender = 'M' AND join_month_short = 'Jan'
UNION ALL SELECT 'gender', line FROM lines WHERE gender = 'M'
UNION ALL SELECT 'short_info', concat_ws(',', UNPACK(coalesce(COLUMNS(*), '')))
FROM (SELECT emp_id, name_prefix, first_name, middle_initial, last_name, email FROM staff)
