-- Every account with its number of devices, fewest first.
SELECT
    account_id, email, count(device_id) AS devices_count,
    email || ' ' || count(device_id) AS message
FROM account LEFT JOIN device USING (account_id)
GROUP BY account_id, email
ORDER BY devices_count, account_id
