-- Old and new row images of the feed taken as one write.
WITH deletes AS (SELECT device_id FROM device_change WHERE op = 'delete'),
updates AS (SELECT * FROM device_change ANTI JOIN deletes USING (device_id) WHERE op = 'update')
SELECT device_id, 'delete' AS change_type, device_name, description, account_id
FROM device SEMI JOIN deletes USING (device_id)
UNION ALL
SELECT device_id, 'update_before', device_name, description, account_id
FROM device SEMI JOIN updates USING (device_id)
UNION ALL
SELECT
    device_id, 'update_after',
    coalesce(
        arg_max([u.device_name], seq) FILTER ('device_name' IN assigned),
        any_value([d.device_name])
    )[1] AS device_name,
    coalesce(
        arg_max([u.description], seq) FILTER ('description' IN assigned),
        any_value([d.description])
    )[1] AS description,
    coalesce(
        arg_max([u.account_id], seq) FILTER ('account_id' IN assigned),
        any_value([d.account_id])
    )[1] AS account_id
FROM device d JOIN updates u USING (device_id) GROUP BY device_id
UNION ALL
SELECT device_id, 'insert', device_name, description, account_id
FROM device_change ANTI JOIN device USING (device_id) WHERE op = 'insert' AND device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY seq) = 1
