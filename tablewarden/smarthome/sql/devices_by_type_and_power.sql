-- Speakers on mains power.
SELECT chip_id, device_name, chip_id || ' ' || device_name AS message
FROM device WHERE device_type = 1 AND NOT powered_by
