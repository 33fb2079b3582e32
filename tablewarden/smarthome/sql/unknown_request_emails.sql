-- Emails with requests but no account.
SELECT email, count(DISTINCT seq) AS request_count
FROM device_request ANTI JOIN account USING (email)
WHERE email IS NOT NULL GROUP BY email
