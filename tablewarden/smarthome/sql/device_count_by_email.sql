-- Devices owned by each email that sent a request.
SELECT email, count(device_id) AS devices_count
FROM (SELECT DISTINCT email FROM device_request)
LEFT JOIN account USING (email)
LEFT JOIN device USING (account_id)
GROUP BY email
