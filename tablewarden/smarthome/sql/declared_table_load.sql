-- Imported lines as a table with lengths and defaults stores them.
WITH filled AS (
    SELECT line_id,
        IF('chip_id' IN omitted, NULL, chip_id) AS chip_id,
        IF('device_name' IN omitted, 'Device', device_name) AS device_name,
        IF('description' IN omitted, '', description) AS description,
        IF('device_type' IN omitted, NULL, device_type) AS device_type,
        IF('powered_by' IN omitted, false, powered_by) AS powered_by,
        IF('account_id' IN omitted, 1, account_id) AS account_id
    FROM device_import
)
SELECT * REPLACE (
    left(chip_id, 16) AS chip_id,
    left(device_name, 20) AS device_name,
    left(description, 100) AS description
)
FROM filled
WHERE (
    length(rtrim(chip_id, ' ')) > 16
    OR length(rtrim(device_name, ' ')) > 20
    OR length(rtrim(description, ' ')) > 100
) IS NOT TRUE
