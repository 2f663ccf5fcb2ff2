SELECT class,
    avg(sepal_length) FILTER (isfinite(sepal_length)) AS sepal_length,
    avg(sepal_width) FILTER (isfinite(sepal_width)) AS sepal_width,
    avg(petal_length) FILTER (isfinite(petal_length)) AS petal_length,
    avg(petal_width) FILTER (isfinite(petal_width)) AS petal_width,
    count(*) AS row_count
FROM flower_measurements
GROUP BY class
