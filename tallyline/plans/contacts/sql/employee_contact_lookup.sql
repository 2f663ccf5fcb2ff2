WITH staff AS (
    FROM employees_first UNION ALL FROM employees_second
), everyone AS (
    SELECT 'staff' AS origin, first_name || ' ' || last_name AS name, emp_id, email FROM staff
    UNION ALL BY NAME SELECT 'lists' AS origin, name, nullif(email, '') AS email FROM contact_emails
    UNION ALL BY NAME SELECT 'lists' AS origin, name, nullif(phone, '') AS phone FROM contact_phones
), plain AS (
    SELECT * REPLACE (translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name)
    FROM everyone
    WHERE name IS NOT NULL
), people AS (
    SELECT name, count(DISTINCT emp_id) AS employee_ids FROM plain WHERE origin = 'staff' GROUP BY name
), listed AS (
    SELECT name, count(DISTINCT email) AS emails, count(DISTINCT phone) AS phones
    FROM plain WHERE origin = 'lists' GROUP BY name
), work_emails AS (
    SELECT name, email FROM plain WHERE origin = 'staff' AND email IS NOT NULL
    INTERSECT SELECT name, email FROM plain WHERE origin = 'lists'
)
SELECT name, employee_ids, coalesce(emails, 0) AS email_count, coalesce(phones, 0) AS phone_count,
    name IN (SELECT name FROM work_emails) AS work_email_listed
FROM people LEFT JOIN listed USING (name)
