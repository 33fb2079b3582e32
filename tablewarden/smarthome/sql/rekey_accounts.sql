-- Each device's owner after the usable key changes, under every action.
WITH entries AS (
    SELECT account_id, arg_max_null(new_account_id, seq) AS new_id
    FROM account_change SEMI JOIN account USING (account_id)
    WHERE op = 'update' AND 'account_id' IN assigned GROUP BY account_id
),
usable AS (
    SELECT * FROM entries WHERE new_id NOT IN (SELECT account_id FROM account)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
),
afterwards AS (
    SELECT coalesce(new_id, account_id) AS id FROM account LEFT JOIN usable USING (account_id)
)
SELECT
    device_id, account_id AS old_account_id, new_id IS NOT NULL AS blocks,
    coalesce(new_id, account_id) AS cascade_owner,
    CASE WHEN new_id IS NULL THEN account_id END AS set_null_owner,
    CASE WHEN new_id IS NOT NULL AND 1 IN (SELECT id FROM afterwards) THEN 1
        ELSE account_id END AS set_default_owner
FROM device LEFT JOIN usable USING (account_id)
