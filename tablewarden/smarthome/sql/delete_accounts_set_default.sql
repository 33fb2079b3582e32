-- Devices of deleted accounts move to account 1, provided that it survives.
WITH targeted AS (
    SELECT * FROM account
    WHERE account_id IN (SELECT account_id FROM account_change WHERE op = 'delete')
),
deleted AS (
    SELECT * FROM targeted
    WHERE 1 IN (SELECT account_id FROM account EXCEPT SELECT account_id FROM targeted)
)
SELECT
    device_id, chip_id, CASE WHEN t.account_id IS NULL THEN d.account_id ELSE 1 END AS account_id,
    t.account_id IS NOT NULL AS moved
FROM device d LEFT JOIN deleted t ON t.account_id = d.account_id
