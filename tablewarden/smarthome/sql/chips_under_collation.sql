-- Imported chips, screened for uniqueness without regard to case and trailing spaces.
WITH stored AS (
    SELECT lower(rtrim(chip_id, ' ')) AS folded, min(device_id) AS device_id
    FROM device GROUP BY ALL
),
lines AS (
    SELECT line_id, chip_id, lower(rtrim(chip_id, ' ')) AS folded
    FROM device_import WHERE chip_id IS NOT NULL
)
SELECT line_id, chip_id,
    IF(device_id IS NULL AND line_id = min(line_id) OVER (PARTITION BY folded), 'new', 'duplicate')
        AS status,
    device_id
FROM lines LEFT JOIN stored USING (folded)
