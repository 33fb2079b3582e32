-- The first valid line of each new chip, with the next key and a numbered default name.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN 'device_name' IN omitted THEN 'Device' ELSE device_name END AS device_name,
        CASE WHEN 'powered_by' IN omitted THEN false ELSE powered_by END AS powered_by
    )
    FROM device_import
),
firsts AS (
    SELECT * FROM filled ANTI JOIN device USING (chip_id)
    WHERE chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20
    QUALIFY line_id = min(line_id) OVER (PARTITION BY chip_id)
),
keyed AS (
    SELECT *, (SELECT coalesce(max(device_id), 0) FROM device)
        + row_number() OVER (ORDER BY line_id) AS new_id
    FROM firsts
)
SELECT
    line_id, new_id AS device_id, chip_id,
    CASE WHEN device_name = 'Device' THEN 'Device ' || new_id ELSE device_name END AS device_name,
    device_type::SMALLINT AS device_type, powered_by
FROM keyed
