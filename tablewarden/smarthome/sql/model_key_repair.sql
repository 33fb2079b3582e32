-- One row per declared key, with the number of rows merged into it.
WITH heirs AS (
    SELECT group_id, first(group_id) OVER same AS heir,
        group_id = heir OR account_id = first(account_id) OVER same AS inherits
    FROM device_group WINDOW same AS (PARTITION BY email, group_name ORDER BY group_id)
),
entries(table_name, id_1, id_2, expiration_date) AS (
    SELECT 'plus_upgrade', account_id, NULL::BIGINT, expiration_date FROM plus_upgrade
    UNION ALL SELECT 'device_group', heir, NULL, NULL FROM heirs
    UNION ALL SELECT 'account_user', user_id, account_id, NULL FROM account_user
    UNION ALL SELECT 'favourite', user_id, device_id, NULL FROM favourite
    UNION ALL SELECT 'group_device', coalesce(heir, group_id), device_id, NULL
    FROM group_device LEFT JOIN heirs USING (group_id) WHERE heir IS NULL OR inherits
)
SELECT table_name, id_1, id_2, max(expiration_date) AS expiration_date, count(*) AS merged_rows
FROM entries GROUP BY ALL
