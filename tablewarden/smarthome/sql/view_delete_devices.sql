-- Owned devices with the default name go; hidden devices are counted in one row.
SELECT
    a.account_id, email,
    count(*) FILTER (device_name = 'Device' AND email IS NOT NULL) AS devices_deleted,
    count(device_id) - devices_deleted AS devices_left
FROM account a FULL JOIN device d ON a.account_id = d.account_id GROUP BY a.account_id, email
