-- Keys of the rows that must go for every relationship to hold.
WITH accounts AS (
    SELECT account_id FROM account
    WHERE creator_id IN (SELECT user_id FROM app_user)
        AND account_id IN (SELECT account_id FROM account_user SEMI JOIN app_user USING (user_id))
),
devices AS (SELECT device_id FROM device WHERE account_id IS NULL OR account_id IN (FROM accounts)),
sets AS (
    SELECT group_id FROM device_group SEMI JOIN accounts USING (account_id)
    WHERE group_id IN (SELECT group_id FROM group_device SEMI JOIN devices USING (device_id))
),
users AS (SELECT user_id FROM app_user),
removed (table_name, id_1, id_2) AS (
    SELECT 'account', account_id, NULL::BIGINT FROM account ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'device', device_id, NULL FROM device ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'device_group', group_id, NULL FROM device_group ANTI JOIN sets USING (group_id)
    UNION ALL
    SELECT 'plus_upgrade', account_id, NULL FROM plus_upgrade ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'account_user', * FROM account_user
    WHERE (user_id IN (FROM users) AND account_id IN (FROM accounts)) IS NOT TRUE
    UNION ALL
    SELECT 'favourite', * FROM favourite
    WHERE (user_id IN (FROM users) AND device_id IN (FROM devices)) IS NOT TRUE
    UNION ALL
    SELECT 'group_device', * FROM group_device
    WHERE (group_id IN (FROM sets) AND device_id IN (FROM devices)) IS NOT TRUE
)
SELECT *, count(*) AS row_count FROM removed GROUP BY ALL
