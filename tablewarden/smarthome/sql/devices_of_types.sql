-- Devices of the three known types, with the type's name.
SELECT
    device_id, chip_id, device_type,
    ['speaker', 'light', 'air controller'][device_type] AS type_name
FROM device WHERE device_type IN (1, 2, 3)
