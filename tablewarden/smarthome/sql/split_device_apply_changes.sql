-- Devices that are not deleted, with their last allowed name and description.
WITH updates AS (
    SELECT
        device_id,
        arg_max([device_name], seq) FILTER ('device_name' IN assigned) AS new_name,
        arg_max([description], seq) FILTER ('description' IN assigned) AS new_description
    FROM device_change
    WHERE op = 'update'
        AND NOT list_has_any(assigned, ['device_id', 'chip_id', 'device_type', 'powered_by'])
        AND ('device_name' IN assigned AND length(device_name) > 20) IS NOT TRUE
        AND ('description' IN assigned AND length(description) > 100) IS NOT TRUE
    GROUP BY device_id
)
SELECT
    device_id, coalesce(new_name, [device_name])[1] AS device_name,
    coalesce(new_description, [description])[1] AS description, chip_id, device_type, powered_by
FROM device
LEFT JOIN updates USING (device_id)
ANTI JOIN (SELECT device_id FROM device_change WHERE op = 'delete') USING (device_id)
