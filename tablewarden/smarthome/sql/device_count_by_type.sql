-- Devices with a name, per type.
SELECT device_type AS type, count(device_name) AS count FROM device GROUP BY device_type
