-- Emails on at least one request row in a hundred.
SELECT email, count(*) AS row_estimate FROM device_request WHERE email IS NOT NULL
GROUP BY email HAVING 100 * count(*) >= (SELECT count(email) FROM device_request)
