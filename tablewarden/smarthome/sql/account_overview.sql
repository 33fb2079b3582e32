-- Each account's devices, members, groups, favourites and spending.
SELECT
    account_id, email,
    (SELECT count(*) FROM device WHERE account_id = a.account_id AND device_type = 1) AS speakers,
    (SELECT count(*) FROM device WHERE account_id = a.account_id AND device_type = 2) AS lights,
    (SELECT count(*) FROM device WHERE account_id = a.account_id AND device_type = 3)
        AS air_controllers,
    (SELECT count(DISTINCT user_id) FROM account_user WHERE account_id = a.account_id)
        AS member_count,
    (SELECT count(*) FROM device_group WHERE account_id = a.account_id) AS group_count,
    (SELECT count(user_id) FROM (SELECT DISTINCT * FROM favourite) JOIN device USING (device_id)
        WHERE account_id = a.account_id) AS favourite_count,
    (SELECT coalesce(sum(price), 0) FROM (SELECT DISTINCT * FROM plus_upgrade)
        WHERE account_id = a.account_id)::DECIMAL(29, 4) AS upgrade_spend
FROM account a
