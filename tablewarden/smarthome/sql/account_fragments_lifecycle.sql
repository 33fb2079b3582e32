-- Routed accounts that neither had nor were given a user limit of 10.
SELECT
    account_id,
    CASE WHEN email LIKE '%.ru' THEN 'ru' WHEN email LIKE '%.com' THEN 'com' END AS fragment,
    email, users_count_limit, create_date
FROM account
WHERE fragment IS NOT NULL AND account_id % 3 <> 0 AND users_count_limit IS DISTINCT FROM 10
