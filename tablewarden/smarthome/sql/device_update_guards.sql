-- The first guard of each target that stops an update.
WITH updates AS (
    SELECT DISTINCT
        seq, assigned, list_has_any(assigned, ['chip_id', 'device_type', 'powered_by']) AS fixed
    FROM device_change WHERE op = 'update'
)
SELECT
    seq,
    CASE WHEN fixed THEN 'parameters' ELSE 'allowed' END AS device_table,
    CASE WHEN 'email' IN assigned THEN 'owner' WHEN fixed THEN 'parameters'
        ELSE 'allowed' END AS joined_view,
    CASE WHEN 'device_id' IN assigned THEN 'key' WHEN fixed THEN 'parameters'
        ELSE 'allowed' END AS halves_view,
    CASE WHEN list_has_any(assigned, ['device_id', 'chip_id', 'device_type', 'account_id'])
        THEN 'parameters' ELSE 'allowed' END AS linked_table,
    CASE WHEN 'email' IN assigned THEN 'owner'
        WHEN list_has_any(assigned, ['chip_id', 'device_type']) THEN 'parameters'
        ELSE 'allowed' END AS linked_view
FROM updates
