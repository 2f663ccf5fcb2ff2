SELECT sold_at, if(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001', TRY_CAST(day AS DATE), NULL) AS sale_date
FROM (SELECT sold_at, split_part(sold_at, ' ', 1) AS day FROM sale_records)
