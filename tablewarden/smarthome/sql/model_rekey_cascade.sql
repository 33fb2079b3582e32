-- Old and new ids of all rows once accounts and devices are numbered from 1.
WITH accounts AS (SELECT account_id, row_number() OVER (ORDER BY account_id) AS new FROM account),
devices AS (
    SELECT device_id, row_number() OVER (ORDER BY device_id) AS new FROM device
    WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM account)
),
stray_groups AS (
    SELECT group_id FROM device_group ANTI JOIN account USING (account_id) WHERE account_id NOTNULL
),
entries(table_name, account_id, device_id, other_id) AS (
    SELECT 'account', account_id, NULL::BIGINT, NULL::BIGINT FROM account
    UNION ALL SELECT 'device', account_id, device_id, NULL FROM device
    UNION ALL SELECT 'account_user', account_id, NULL, user_id FROM account_user
    UNION ALL SELECT 'favourite', NULL, device_id, user_id FROM favourite
    UNION ALL SELECT 'device_group', account_id, NULL, group_id FROM device_group
    UNION ALL SELECT 'group_device', NULL, device_id, group_id FROM group_device
    UNION ALL SELECT 'plus_upgrade', account_id, NULL, NULL FROM plus_upgrade
),
judged AS (
    SELECT table_name, account_id, device_id, other_id, a.new AS account_key, d.new AS device_key,
        (account_id NOTNULL AND a.new ISNULL) OR (device_id NOTNULL AND d.new ISNULL)
            OR (table_name = 'group_device' AND group_id NOTNULL) AS quarantined
    FROM entries
    LEFT JOIN accounts a USING (account_id)
    LEFT JOIN devices d USING (device_id)
    LEFT JOIN stray_groups ON group_id = other_id
)
SELECT table_name, account_id AS old_account_id, device_id AS old_device_id, other_id, quarantined,
    IF(quarantined, NULL, account_key) AS new_account_id,
    IF(quarantined, NULL, device_key) AS new_device_id, count(*) AS row_count
FROM judged GROUP BY ALL
