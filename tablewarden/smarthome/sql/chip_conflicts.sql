-- Chips that occur more than once across the stored devices and both feeds.
WITH chips AS (
    SELECT chip_id, 'stored' AS source FROM device
    UNION ALL SELECT chip_id, 'import' FROM device_import
    UNION ALL SELECT chip_id, 'request' FROM (SELECT DISTINCT seq, chip_id FROM device_request)
)
SELECT
    chip_id,
    count(*) FILTER (source = 'stored') AS stored_count,
    count(*) FILTER (source = 'import') AS import_count,
    count(*) FILTER (source = 'request') AS request_count
FROM chips WHERE chip_id IS NOT NULL GROUP BY chip_id HAVING count(*) > 1
