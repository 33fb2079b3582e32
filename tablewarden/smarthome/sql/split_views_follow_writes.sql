-- What the three views over split tables show after the insert, the renames and the deletes.
WITH steps (step) AS (VALUES (1), (2), (3)),
routed AS (
    SELECT account_id, email,
        account_id IN (SELECT account_id FROM account_change WHERE op = 'delete') IS TRUE AS closed
    FROM account WHERE email LIKE '%.ru' OR email LIKE '%.com'
),
renames AS (
    SELECT device_id, arg_max([device_name], seq) AS last_name
    FROM device_change WHERE op = 'update' AND 'device_name' IN assigned GROUP BY device_id
),
devices AS (
    SELECT step, device_id, email,
        IF(step > 1 AND last_name IS NOT NULL, last_name[1], device_name) AS device_name
    FROM steps, device LEFT JOIN renames USING (device_id) LEFT JOIN routed USING (account_id)
    WHERE step < 3 OR closed IS NOT TRUE
),
readings (view_name, step, id, email, device_name) AS (
    SELECT 'accounts', step, account_id, email, NULL FROM steps, routed WHERE step < 3 OR NOT closed
    UNION ALL SELECT 'devices', step, device_id, NULL, device_name FROM devices
    UNION ALL SELECT 'joined', * FROM devices WHERE email IS NOT NULL
)
SELECT view_name, id, email, device_name,
    bool_or(step = 1) AS after_insert,
    bool_or(step = 2) AS after_update,
    bool_or(step = 3) AS after_delete
FROM readings GROUP BY ALL
