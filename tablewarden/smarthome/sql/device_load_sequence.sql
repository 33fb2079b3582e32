-- Lines that omit their key draw the next number, whether or not they are then loaded.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN 'device_name' IN omitted THEN 'Device' ELSE device_name END AS device_name
    )
    FROM device_import
),
keyed AS (
    SELECT * REPLACE (
        CASE WHEN drawn THEN row_number() OVER (PARTITION BY drawn ORDER BY line_id)
            ELSE device_id END AS device_id
    )
    FROM (SELECT *, list_contains(omitted, 'device_id') AS drawn FROM filled)
),
checked AS (
    SELECT *, coalesce(
        device_id IS NOT NULL AND chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20, false
    ) AS valid
    FROM keyed
)
SELECT line_id, drawn, device_id, chip_id, CASE
    WHEN NOT valid THEN 'invalid'
    WHEN line_id > min(line_id) OVER (PARTITION BY valid, chip_id)
        OR line_id > min(line_id) OVER (PARTITION BY valid, device_id) THEN 'duplicate'
    ELSE 'loaded' END AS status
FROM checked
