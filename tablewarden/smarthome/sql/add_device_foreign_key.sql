-- Devices whose owner is not an account.
SELECT device_id, chip_id, account_id
FROM device ANTI JOIN account USING (account_id) WHERE account_id IS NOT NULL
