SELECT class, avg(sepal_width) FILTER (isfinite(sepal_width)) AS mean_sepal_width FROM flower_measurements GROUP BY class
