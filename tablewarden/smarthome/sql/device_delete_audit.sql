-- One audit line per stored device that the feed deletes.
SELECT
    device_id, seq, chip_id, device_name,
    'Было удалено устройство с именем ' || device_name AS message
FROM device
JOIN (SELECT device_id, min(seq) AS seq FROM device_change WHERE op = 'delete' GROUP BY device_id)
USING (device_id)
