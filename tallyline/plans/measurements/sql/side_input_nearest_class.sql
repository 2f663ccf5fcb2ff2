WITH complete AS (
    FROM flower_measurements
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
), means AS (
    SELECT class AS name, [avg(sepal_length), avg(sepal_width), avg(petal_length), avg(petal_width)] AS centre
    FROM complete
    WHERE class IS NOT NULL
    GROUP BY class
    HAVING 100 * count(*) >= (SELECT count(*) FROM complete)
)
SELECT file_id, line_no, class, name AS nearest_class,
    list_distance(centre, [sepal_length, sepal_width, petal_length, petal_width]) AS distance
FROM complete LEFT JOIN means ON true
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY distance, name) = 1
