-- Declared keys that more than one row holds.
WITH held (table_name, key_1, key_2) AS (
    SELECT 'account_user', user_id::VARCHAR, account_id::VARCHAR FROM account_user
    UNION ALL SELECT 'favourite', user_id::VARCHAR, device_id::VARCHAR FROM favourite
    UNION ALL SELECT 'group_device', group_id::VARCHAR, device_id::VARCHAR FROM group_device
    UNION ALL SELECT 'plus_upgrade', account_id::VARCHAR, NULL FROM plus_upgrade
    UNION ALL SELECT 'device_group', email, group_name FROM device_group
)
SELECT *, count(*) AS row_count FROM held GROUP BY ALL HAVING count(*) > 1
