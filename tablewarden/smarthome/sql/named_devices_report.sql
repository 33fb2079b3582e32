-- Speakers on mains power whose name is anything but the default.
SELECT chip_id, 'device with chip ' || chip_id || ' is named' AS message
FROM device WHERE device_type = 1 AND NOT powered_by AND device_name IS DISTINCT FROM 'Device'
