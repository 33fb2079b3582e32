-- Devices that no deleted account owned.
WITH targeted AS (
    SELECT * FROM account
    WHERE account_id IN (SELECT account_id FROM account_change WHERE op = 'delete')
)
SELECT device_id, chip_id, account_id FROM device ANTI JOIN targeted USING (account_id)
