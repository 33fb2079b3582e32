-- Devices after the relabelling. One over-long name refuses its whole update.
WITH unnamed AS (
    SELECT *, device_name = 'Device' AND powered_by AS aimed,
        aimed AND count(*) FILTER (aimed AND length(chip_id) > 20) OVER () = 0 AS hit
    FROM device
),
named AS (
    SELECT device_id, IF(hit, chip_id, device_name) AS device_name,
        IF(hit, 'Device', description) AS description, chip_id, device_type, powered_by
    FROM unnamed
)
SELECT * REPLACE (
    IF(
        device_type = 2
            AND NOT EXISTS (FROM named WHERE device_type = 2 AND length(device_name) > 14),
        device_name || ' light',
        device_name
    ) AS device_name
)
FROM named WHERE (device_type = 3 AND description = '') IS NOT TRUE
