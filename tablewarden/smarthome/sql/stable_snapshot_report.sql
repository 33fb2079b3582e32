-- Both reads of the snapshot show the stored devices; the live table shows two more writes.
WITH readings AS (
    SELECT unnest(['first', 'repeated']) AS reading, device_type, device_name FROM device
    UNION ALL
    SELECT 'live', device_type, CASE
        WHEN device_id IN (SELECT device_id FROM device_change WHERE op = 'update') THEN 'my device'
        ELSE device_name END
    FROM device
    UNION ALL
    SELECT 'live', device_type, device_name
    FROM (SELECT DISTINCT * FROM device_change WHERE op = 'insert')
)
SELECT
    reading, device_type, count(*) AS device_count,
    count(*) FILTER (device_name = 'Device') AS default_named
FROM readings GROUP BY reading, device_type
