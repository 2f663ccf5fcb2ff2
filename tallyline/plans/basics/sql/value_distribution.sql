SELECT count(quantity) AS count, coalesce(sum(quantity), 0)::BIGINT AS sum, min(quantity) AS min, max(quantity) AS max,
    avg(quantity) AS mean
FROM sale_records
