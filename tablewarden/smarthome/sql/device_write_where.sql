-- The copy by name, once near-default names are the default and unnamed strays are gone.
SELECT IF(lower(rtrim(device_name, ' ')) = 'device', 'Device', device_name) AS device_name,
    device_type, powered_by, count(*) AS device_count
FROM device
WHERE device.device_name IS NOT NULL OR account_id IS NOT NULL
GROUP BY ALL
