SELECT file_id, line_no, measure, class, value,
    (value - avg(value) OVER peers) / nullif(stddev_samp(value) OVER peers, 0) AS z_score
FROM flower_measurements UNPIVOT (value FOR measure IN (sepal_length, sepal_width, petal_length, petal_width))
WHERE class IS NOT NULL AND isfinite(value)
WINDOW peers AS (PARTITION BY class, measure)
QUALIFY min(value) OVER peers < max(value) OVER peers AND abs(z_score) > 3
