WITH placed AS (
    SELECT *, count(coalesce(email, phone)) OVER (
        PARTITION BY name ORDER BY email NULLS LAST, phone NULLS LAST ROWS UNBOUNDED PRECEDING) AS place
    FROM (FROM contact_emails UNION ALL BY NAME FROM contact_phones)
), paged AS (
    SELECT *, greatest(1, (place + 99) // 100) AS page FROM placed
)
SELECT name, page, max(page) OVER (PARTITION BY name) AS page_count, concat(
    name, '; [', string_agg('''' || email || '''', ', ' ORDER BY email),
    ']; [', string_agg('''' || phone || '''', ', ' ORDER BY phone), ']') AS line
FROM paged
GROUP BY name, page
