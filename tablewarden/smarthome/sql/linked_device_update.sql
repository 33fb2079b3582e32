-- Devices under their last allowed name, with the updates applied to and refused for each.
WITH judged AS (
    SELECT DISTINCT seq, device_id, device_name, 'device_name' IN assigned AS renames,
        list_has_any(assigned, ['device_id', 'chip_id', 'device_type', 'account_id'])
            OR coalesce(renames AND length(device_name) > 20, false) AS refused
    FROM device_change WHERE op = 'update'
),
totals AS (
    SELECT device_id, arg_max([device_name], seq) FILTER (renames AND NOT refused) AS last,
        count(*) FILTER (renames AND NOT refused) AS applied, count(*) FILTER (refused) AS refused
    FROM judged GROUP BY device_id
)
SELECT device_id, coalesce(last, [device_name])[1] AS device_name, chip_id, device_type, account_id,
    coalesce(applied, 0) AS applied_count, coalesce(refused, 0) AS refused_count
FROM device LEFT JOIN totals USING (device_id)
