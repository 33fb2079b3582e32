-- Routed accounts that are not deleted, with their last allowed user limit.
WITH updates AS (
    SELECT account_id, arg_max([users_count_limit], seq) AS new_limit
    FROM account_change
    WHERE op = 'update' AND 'users_count_limit' IN assigned
        AND NOT list_has_any(assigned, ['account_id', 'email', 'create_date'])
        AND coalesce(users_count_limit, 0) BETWEEN 0 AND 255
    GROUP BY account_id
)
SELECT
    account_id,
    CASE WHEN email LIKE '%.ru' THEN 'ru' WHEN email LIKE '%.com' THEN 'com' END AS fragment,
    email, coalesce(new_limit, [users_count_limit])[1]::SMALLINT AS users_count_limit, create_date
FROM account
LEFT JOIN updates USING (account_id)
ANTI JOIN (SELECT account_id FROM account_change WHERE op = 'delete') USING (account_id)
WHERE fragment IS NOT NULL
