WITH staff AS (
    FROM employees_first UNION ALL FROM employees_second
)
SELECT join_year, gender,
    count(*) FILTER (join_month_short = 'Jan') AS joined_jan,
    count(*) FILTER (join_month_short = 'Feb') AS joined_feb,
    count(*) FILTER (join_month_short = 'Mar') AS joined_mar,
    count(*) FILTER (join_month_short = 'Apr') AS joined_apr,
    count(*) FILTER (join_month_short = 'May') AS joined_may,
    count(*) FILTER (join_month_short = 'Jun') AS joined_jun,
    count(*) FILTER (join_month_short = 'Jul') AS joined_jul,
    count(*) FILTER (join_month_short = 'Aug') AS joined_aug,
    count(*) FILTER (join_month_short = 'Sep') AS joined_sep,
    count(*) FILTER (join_month_short = 'Oct') AS joined_oct,
    count(*) FILTER (join_month_short = 'Nov') AS joined_nov,
    count(*) FILTER (join_month_short = 'Dec') AS joined_dec,
    count(*) FILTER (NOT regexp_full_match(coalesce(join_month_short, ''), 'Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec'))
        AS joined_other,
    count(*) AS total
FROM staff
GROUP BY join_year, gender
