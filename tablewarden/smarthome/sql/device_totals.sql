-- All devices, and those that need attention.
SELECT
    count(*) AS devices,
    count(*) FILTER (account_id IS NULL) AS ownerless,
    count(*) FILTER (account_id = 1) AS with_default_owner,
    count(*) FILTER (device_name = 'Device') AS with_default_name,
    count(*) FILTER (chip_id <> upper(chip_id)) AS with_lower_case_chip
FROM device
