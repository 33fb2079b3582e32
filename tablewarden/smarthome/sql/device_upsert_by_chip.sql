-- Stored devices merged with the last valid line of each chip.
WITH offers AS (
    SELECT * FROM device_import
    WHERE coalesce(length(description), 0) <= 100
        AND chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20
    QUALIFY line_id = max(line_id) OVER (PARTITION BY chip_id)
)
SELECT
    chip_id,
    CASE WHEN line_id IS NULL THEN 'untouched' WHEN d.device_id IS NULL THEN 'inserted'
        WHEN d.device_type <> o.device_type THEN 'refused' ELSE 'updated' END AS action,
    CASE WHEN action IN ('untouched', 'refused') THEN d.device_name
        WHEN NOT list_contains(omitted, 'device_name') THEN o.device_name
        WHEN action = 'inserted' THEN 'Device' ELSE d.device_name END AS device_name,
    CASE WHEN action IN ('untouched', 'refused') THEN d.description
        WHEN NOT list_contains(omitted, 'description') THEN o.description
        WHEN action = 'inserted' THEN '' ELSE d.description END AS description,
    coalesce(d.device_type, o.device_type)::SMALLINT AS device_type
FROM device d FULL JOIN offers o USING (chip_id)
