WITH contacts AS (
    SELECT 'email' AS kind, name,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM contact_emails
    UNION ALL SELECT 'phone', name, regexp_replace(phone, '[^0-9]', '', 'g') FROM contact_phones
)
SELECT kind, contact, count(DISTINCT name) AS name_count, min(name) AS lowest_name, max(name) AS highest_name
FROM contacts
WHERE name != '' AND contact != ''
GROUP BY ALL
HAVING name_count > 1
