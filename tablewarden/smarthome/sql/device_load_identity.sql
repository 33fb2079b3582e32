-- The first valid line per chip is loaded, and keyed from 1 in line order.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN 'device_name' IN omitted THEN 'Device' ELSE device_name END AS device_name,
        CASE WHEN 'powered_by' IN omitted THEN false ELSE powered_by END AS powered_by
    )
    FROM device_import
),
checked AS (
    SELECT *, coalesce(
        chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20, false
    ) AS valid
    FROM filled
),
decided AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY valid, chip_id ORDER BY line_id) > 1 THEN 'duplicate'
        ELSE 'loaded' END AS status
    FROM checked
)
SELECT
    line_id, status,
    CASE WHEN status = 'loaded'
        THEN row_number() OVER (PARTITION BY status ORDER BY line_id) END AS device_id,
    chip_id, device_name, device_type, powered_by
FROM decided
