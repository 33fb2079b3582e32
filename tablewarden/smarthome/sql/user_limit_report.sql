-- Each account's existing members against the user limit in force on the business day.
WITH counted AS (
    SELECT
        *,
        (SELECT max(new_users_count_limit) FROM plus_upgrade p WHERE p.account_id = a.account_id
            AND DATE '2025-04-01' BETWEEN p.create_date AND p.expiration_date) AS raised,
        (SELECT count(DISTINCT user_id) FROM account_user m SEMI JOIN app_user USING (user_id)
            WHERE m.account_id = a.account_id) AS member_count
    FROM account a
)
SELECT
    account_id, raised IS NOT NULL AS upgraded,
    coalesce(raised, users_count_limit) AS effective_limit, member_count,
    coalesce(member_count > effective_limit, false) AS over_limit
FROM counted
