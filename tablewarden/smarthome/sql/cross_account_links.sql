-- Favourites and group links whose device belongs to another account.
WITH owned AS (SELECT device_id, account_id AS owner_id FROM device WHERE account_id IS NOT NULL)
SELECT 'favourite' AS link_table, user_id AS holder_id, device_id, owner_id
FROM favourite f JOIN owned USING (device_id)
WHERE user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM account_user WHERE user_id = f.user_id AND account_id = owner_id)
UNION
SELECT 'group_device', group_id, device_id, owner_id
FROM group_device JOIN owned USING (device_id) JOIN device_group USING (group_id)
WHERE account_id <> owner_id
