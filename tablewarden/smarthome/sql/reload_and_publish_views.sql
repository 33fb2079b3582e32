-- Both tables renumbered from 1, without the devices of unknown owners.
WITH renumbered AS (SELECT *, row_number() OVER (ORDER BY account_id) AS new_id FROM account)
SELECT
    row_number() OVER (ORDER BY d.device_id) AS device_id,
    chip_id, device_name, device_type, new_id AS account_id, email
FROM device d LEFT JOIN renumbered a ON a.account_id = d.account_id
WHERE d.account_id IS NULL OR new_id IS NOT NULL
