WITH complete AS (
    FROM flower_measurements
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
), cells AS (
    SELECT file_id, line_no, class, unnest([1, 2, 3, 4]) AS place,
        unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS value
    FROM complete
    WHERE class IS NOT NULL
)
SELECT a.class, a.measure AS measure_a, b.measure AS measure_b, count(*) AS row_count,
    covar_samp(a.value, b.value) AS covariance,
    if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL) AS correlation
FROM cells a JOIN cells b ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.place < b.place
GROUP BY ALL
HAVING count(*) >= 30
