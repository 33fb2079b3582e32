-- Devices, with their key added to the default name.
SELECT * REPLACE (
    CASE WHEN device_name = 'Device' THEN 'Device ' || device_id ELSE device_name END AS device_name
)
FROM device
