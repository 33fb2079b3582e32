-- Stored devices, and the valid lines that are first with both their id and their chip.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN 'device_name' IN omitted THEN 'Device' ELSE device_name END AS device_name,
        CASE WHEN 'description' IN omitted THEN '' ELSE description END AS description,
        CASE WHEN 'powered_by' IN omitted THEN false ELSE powered_by END AS powered_by
    )
    FROM device_import
),
firsts AS (
    SELECT * FROM filled
    WHERE device_id IS NOT NULL AND coalesce(length(description), 0) <= 100
        AND chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20
    QUALIFY line_id = min(line_id) OVER (PARTITION BY chip_id)
        AND line_id = min(line_id) OVER (PARTITION BY device_id)
)
SELECT device_id, device_name, description, chip_id, device_type, powered_by FROM device
UNION ALL
SELECT device_id, device_name, description, chip_id, device_type::SMALLINT, powered_by
FROM firsts
WHERE device_id NOT IN (SELECT device_id FROM device)
    AND chip_id NOT IN (SELECT chip_id FROM device)
