-- Accounts with a known creator get keys from 1 in their old order.
SELECT
    account_id AS old_account_id,
    CASE WHEN user_id IS NULL THEN 'missing_parent' ELSE 'migrated' END AS status,
    CASE WHEN user_id IS NOT NULL
        THEN count(user_id) OVER (ORDER BY account_id) END AS new_account_id,
    email, users_count_limit, last_login_date, create_date, creator_id
FROM account LEFT JOIN app_user ON user_id = creator_id
