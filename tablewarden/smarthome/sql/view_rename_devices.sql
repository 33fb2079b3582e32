-- Owned devices take the name of their last allowed update.
WITH renames AS (
    SELECT device_id, arg_max([device_name], seq) AS new_name
    FROM device_change
    WHERE op = 'update' AND 'device_name' IN assigned AND coalesce(length(device_name), 0) <= 20
        AND NOT list_has_any(assigned, ['email', 'chip_id', 'device_type', 'powered_by'])
    GROUP BY device_id
),
paired AS (
    SELECT *, email IS NOT NULL AND new_name IS NOT NULL AS renamed
    FROM device LEFT JOIN account USING (account_id) LEFT JOIN renames USING (device_id)
)
SELECT
    chip_id, email, CASE WHEN renamed THEN new_name[1] ELSE device_name END AS device_name, renamed
FROM paired
