SELECT name, coalesce(string_agg(email, '|' ORDER BY email), '') AS emails,
    coalesce(string_agg(phone, '|' ORDER BY phone), '') AS phones,
    count(email) AS email_count, count(phone) AS phone_count
FROM (FROM contact_emails UNION ALL BY NAME FROM contact_phones)
GROUP BY name
