SELECT CASE WHEN join_weekday_short IN ('Sat', 'Sun') THEN 'weekend'
    WHEN join_weekday_short IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri') THEN 'working day' END AS day_kind, count(*) AS count
FROM employees_first
GROUP BY ALL
