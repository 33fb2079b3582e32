-- Devices that neither had nor were given the description Broken.
SELECT device_id, device_name, description, chip_id, device_type, powered_by
FROM device WHERE device_id % 2 <> 0 AND description IS DISTINCT FROM 'Broken'
