-- Orphan ids of the nine relationships, and childless parents of the two mandatory ones.
WITH pointers (child_table, parent_table, id) AS (
    SELECT 'device', 'account', account_id FROM device
    UNION ALL SELECT 'device_group', 'account', account_id FROM device_group
    UNION ALL SELECT 'plus_upgrade', 'account', account_id FROM plus_upgrade
    UNION ALL SELECT 'account_user', 'account', account_id FROM account_user
    UNION ALL SELECT 'account_user', 'app_user', user_id FROM account_user
    UNION ALL SELECT 'favourite', 'app_user', user_id FROM favourite
    UNION ALL SELECT 'favourite', 'device', device_id FROM favourite
    UNION ALL SELECT 'group_device', 'device', device_id FROM group_device
    UNION ALL SELECT 'group_device', 'device_group', group_id FROM group_device
),
parents (child_table, parent_table, id) AS (
    SELECT 'account_user', 'account', account_id FROM account
    UNION ALL SELECT 'group_device', 'device_group', group_id FROM device_group
    UNION ALL SELECT NULL, 'app_user', user_id FROM app_user
    UNION ALL SELECT NULL, 'device', device_id FROM device
)
SELECT child_table, parent_table, 'orphan' AS rule, id, count(*) AS row_count
FROM pointers ANTI JOIN parents USING (parent_table, id) WHERE id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT child_table, parent_table, 'childless', id, 1
FROM parents ANTI JOIN pointers USING (child_table, parent_table, id) WHERE child_table IS NOT NULL
