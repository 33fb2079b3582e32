-- Stored and inserted devices, with lights deleted and speakers renamed.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN 'device_name' IN omitted THEN 'Device' ELSE device_name END AS device_name,
        CASE WHEN 'powered_by' IN omitted THEN false ELSE powered_by END AS powered_by
    )
    FROM device_import
),
firsts AS (
    SELECT * FROM filled
    WHERE account_id IN (SELECT account_id FROM account)
        AND chip_id NOT IN (SELECT chip_id FROM device)
        AND chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20
    QUALIFY line_id = min(line_id) OVER (PARTITION BY chip_id)
),
keyed AS (
    SELECT *, (SELECT coalesce(max(device_id), 0) FROM device)
        + row_number() OVER (ORDER BY line_id) AS new_id
    FROM firsts
),
everything AS (
    SELECT device_id, chip_id, device_name, device_type, powered_by FROM device
    UNION ALL
    SELECT
        new_id, chip_id,
        CASE WHEN device_name = 'Device' THEN 'Device ' || new_id ELSE device_name END,
        device_type::SMALLINT, powered_by
    FROM keyed
)
SELECT
    * REPLACE (CASE WHEN device_type = 1 THEN 'my device' ELSE device_name END AS device_name),
    device_type = 2 AS deleted
FROM everything
