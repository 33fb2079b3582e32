-- Lines are checked by owner, then values, then chip; the inserted ones get the next keys.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN 'device_name' IN omitted THEN 'Device' ELSE device_name END AS device_name
    )
    FROM device_import
),
checked AS (
    SELECT *, CASE
        WHEN (account_id IN (SELECT account_id FROM account)) IS NOT TRUE THEN 'missing_parent'
        WHEN (
            chip_id = upper(chip_id) AND length(chip_id) <= 16
            AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20
        ) IS NOT TRUE THEN 'invalid'
        WHEN chip_id IN (SELECT chip_id FROM device) THEN 'duplicate' END AS fault
    FROM filled
),
decided AS (
    SELECT *, coalesce(fault, CASE
        WHEN line_id = min(line_id) OVER (PARTITION BY fault, chip_id) THEN 'inserted'
        ELSE 'duplicate' END) AS status
    FROM checked
)
SELECT line_id, account_id, chip_id, status, CASE WHEN status = 'inserted' THEN
    (SELECT coalesce(max(device_id), 0) FROM device)
    + row_number() OVER (PARTITION BY status ORDER BY line_id) END AS device_id
FROM decided
