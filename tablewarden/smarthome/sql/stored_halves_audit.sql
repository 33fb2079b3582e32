-- Halves that were split off one table are whole.
SELECT device_id, 'whole' AS state, device_name, chip_id, device_type FROM device
