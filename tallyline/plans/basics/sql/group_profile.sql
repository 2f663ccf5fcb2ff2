-- Means are rounded in whole billionths, so that a tie is recognised exactly.
WITH sums AS (
    SELECT file_id, measure, count(*) AS row_count, count(*) FILTER (isfinite(value)) AS n,
        sum((TRY_CAST(value::VARCHAR AS DECIMAL(27, 9)) * 1000000000)::HUGEINT) AS billionths
    FROM flower_measurements UNPIVOT INCLUDE NULLS (value FOR measure IN (sepal_length, sepal_width, petal_length, petal_width))
    GROUP BY ALL
), means AS (
    SELECT *, sign(billionths) * ((abs(billionths) + 5000000 * n) // (10000000 * n)) / 100 AS mean FROM sums
)
SELECT file_id,
    max(mean) FILTER (measure = 'sepal_length') AS sepal_length,
    max(mean) FILTER (measure = 'sepal_width') AS sepal_width,
    max(mean) FILTER (measure = 'petal_length') AS petal_length,
    max(mean) FILTER (measure = 'petal_width') AS petal_width,
    max(row_count) AS row_count
FROM means
GROUP BY file_id
