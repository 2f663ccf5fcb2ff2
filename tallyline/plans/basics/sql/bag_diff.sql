SELECT name, 'missing' AS side, count(*) AS copies
FROM (SELECT name FROM contact_emails EXCEPT ALL SELECT name FROM contact_phones) GROUP BY name
UNION ALL
SELECT name, 'unexpected', count(*)
FROM (SELECT name FROM contact_phones EXCEPT ALL SELECT name FROM contact_emails) GROUP BY name
