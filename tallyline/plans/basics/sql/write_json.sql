SELECT name, email FROM contact_emails
