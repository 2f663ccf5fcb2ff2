WITH paid AS (
    SELECT region, gender, TRY_CAST(salary AS BIGINT) AS pay, avg(pay) OVER (PARTITION BY region) AS region_mean
    FROM (FROM employees_first UNION FROM employees_second)
    WHERE regexp_full_match(salary, '\d{1,9}')
)
SELECT region, gender, count(*) AS row_count, avg(pay) AS mean_salary, median(pay) AS median_salary,
    avg(pay) / nullif(min(region_mean), 0) AS ratio_to_region
FROM paid
GROUP BY region, gender
