-- Emails and user limits after the feed, with null and shared emails set apart.
WITH statements AS (
    SELECT * FROM account_change
),
last_deletes AS (
    SELECT account_id, max(seq) AS deleted_at FROM statements WHERE op = 'delete' GROUP BY ALL
),
births AS (
    SELECT account_id, email, users_count_limit,
        NULL AS born
    FROM account ANTI JOIN last_deletes USING (account_id)
    UNION ALL
    SELECT account_id, email, users_count_limit,
        seq
    FROM statements LEFT JOIN last_deletes USING (account_id)
    WHERE op = 'insert' AND account_id IS NOT NULL
        AND coalesce(seq > deleted_at, account_id NOT IN (SELECT account_id FROM account))
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq) = 1
),
replayed AS (
    SELECT
        b.account_id,
        coalesce(
            arg_max([s.email], seq)
                FILTER (op = 'update' AND 'email' IN assigned),
            any_value([b.email])
        )[1] AS email,
        coalesce(
            arg_max([s.users_count_limit], seq)
                FILTER (op = 'update' AND 'users_count_limit' IN assigned),
            any_value([b.users_count_limit])
        )[1] AS users_count_limit
    FROM births b
    LEFT JOIN statements s ON s.account_id = b.account_id AND coalesce(seq > born, true)
    GROUP BY b.account_id
)
SELECT *,
    CASE WHEN count(email) OVER (PARTITION BY email) = 1 THEN 'stored' ELSE 'conflict' END AS status
FROM replayed
