WITH lines AS (
    SELECT concat_ws(',', UNPACK(coalesce(COLUMNS(*), ''))) AS line, -1 AS change FROM employees_first
    UNION ALL SELECT concat_ws(',', UNPACK(coalesce(COLUMNS(*), ''))), 1 FROM employees_second
)
SELECT line, if(sum(change) < 0, 'missing', 'unexpected') AS side, abs(sum(change))::BIGINT AS copies
FROM lines
GROUP BY line
HAVING sum(change) != 0
