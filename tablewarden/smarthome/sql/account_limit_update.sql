-- Each account's last allowed device limit, and its number of applied and refused updates.
WITH updates AS (
    SELECT DISTINCT
        seq, account_id, devices_limit,
        list_has_any(assigned, ['account_id', 'email'])
            OR coalesce(devices_limit, 0) NOT BETWEEN 0 AND 255 AS refused
    FROM account_change WHERE op = 'update' AND 'devices_limit' IN assigned
)
SELECT
    account_id, email,
    coalesce(
        arg_max([u.devices_limit], seq) FILTER (NOT refused), any_value([a.devices_limit])
    )[1]::SMALLINT AS devices_limit,
    count(*) FILTER (NOT refused) AS applied_count,
    count(*) FILTER (refused) AS refused_count
FROM account a LEFT JOIN updates u USING (account_id) GROUP BY account_id, email
