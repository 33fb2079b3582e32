-- Devices of deleted accounts, with the first delete of their account.
SELECT device_id, chip_id, device_name, account_id, email, seq
FROM device JOIN account USING (account_id)
JOIN (SELECT account_id, min(seq) AS seq FROM account_change WHERE op = 'delete' GROUP BY ALL)
USING (account_id)
