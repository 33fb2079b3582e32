-- Each request once, with its email's number of devices afterwards.
WITH stored AS (
    SELECT email, count(device_id) AS held, greatest(devices_limit - count(device_id), 0) AS room
    FROM account LEFT JOIN device USING (account_id) GROUP BY email, devices_limit
),
ranked AS (
    SELECT
        seq, email, coalesce(held, 0) AS held, coalesce(room, 5) AS room,
        row_number() OVER (PARTITION BY email ORDER BY seq) AS place
    FROM (SELECT DISTINCT seq, email FROM device_request) LEFT JOIN stored USING (email)
)
SELECT
    seq, email,
    CASE WHEN email IS NULL THEN 'invalid' WHEN place <= room THEN 'admitted'
        ELSE 'quota_exceeded' END AS status,
    CASE WHEN email IS NOT NULL THEN held + least(place, room) END AS devices_after
FROM ranked
