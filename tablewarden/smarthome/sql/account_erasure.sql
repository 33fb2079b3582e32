-- Keys of the targeted accounts and of all rows that hang on them.
WITH targeted AS (
    SELECT * FROM account
    WHERE account_id IN (SELECT account_id FROM account_change WHERE op = 'delete')
),
devices AS (SELECT device_id FROM device SEMI JOIN targeted USING (account_id)),
sets AS (SELECT group_id FROM device_group SEMI JOIN targeted USING (account_id)),
removed (table_name, id_1, id_2) AS (
    SELECT 'account', account_id, NULL::BIGINT FROM targeted
    UNION ALL SELECT 'device', device_id, NULL FROM devices
    UNION ALL SELECT 'device_group', group_id, NULL FROM sets
    UNION ALL
    SELECT 'plus_upgrade', account_id, NULL FROM plus_upgrade SEMI JOIN targeted USING (account_id)
    UNION ALL SELECT 'account_user', * FROM account_user SEMI JOIN targeted USING (account_id)
    UNION ALL SELECT 'favourite', * FROM favourite SEMI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'group_device', * FROM group_device
    WHERE device_id IN (FROM devices) OR group_id IN (FROM sets)
)
SELECT *, count(*) AS row_count FROM removed GROUP BY ALL
