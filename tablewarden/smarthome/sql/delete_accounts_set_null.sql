-- Devices, without an owner where theirs was deleted.
WITH targeted AS (
    SELECT * FROM account
    WHERE account_id IN (SELECT account_id FROM account_change WHERE op = 'delete')
)
SELECT
    device_id, chip_id, CASE WHEN t.account_id IS NULL THEN d.account_id END AS account_id,
    t.account_id IS NOT NULL AS cleared
FROM device d LEFT JOIN targeted t ON t.account_id = d.account_id
