WITH staff AS (
    SELECT 'first' AS source, * FROM employees_first UNION ALL SELECT 'second', * FROM employees_second
), dated AS (
    SELECT *, string_split(join_date, '/') AS parts, CASE
        WHEN regexp_full_match(join_date, '\d\d?/\d\d?/\d\d') AND join_year IN ('19' || parts[3], '20' || parts[3])
        THEN try_strptime(join_year || ' ' || parts[1] || ' ' || parts[2], '%Y %-m %-d') END AS joined_on
    FROM staff
), verdicts AS (
    SELECT source, emp_id, unnest([
        CASE WHEN emp_id IS NULL OR emp_id = '' THEN 'missing_id' END,
        CASE WHEN salary IS NULL OR NOT regexp_full_match(salary, '\d{1,9}') THEN 'bad_salary' END,
        CASE WHEN joined_on IS NULL THEN 'bad_join_date' END,
        CASE WHEN strftime(joined_on, '%b') != coalesce(join_month_short, '') THEN 'wrong_month' END,
        CASE WHEN strftime(joined_on, '%a') != coalesce(join_weekday_short, '') THEN 'wrong_weekday' END
    ]) AS rule
    FROM dated
)
FROM verdicts WHERE rule IS NOT NULL
