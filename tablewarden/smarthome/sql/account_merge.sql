-- Accounts after the feed, in which an insert also overwrites the limits of a present account.
WITH statements AS (
    SELECT * FROM account_change
    WHERE coalesce(users_count_limit, 0) BETWEEN 0 AND 255
        AND coalesce(devices_limit, 0) BETWEEN 0 AND 255
        AND NOT (op = 'update' AND list_has_any(assigned, ['account_id', 'email', 'create_date']))
),
last_deletes AS (
    SELECT account_id, max(seq) AS deleted_at FROM statements WHERE op = 'delete' GROUP BY ALL
),
births AS (
    SELECT account_id, email, users_count_limit, devices_limit, create_date,
        NULL AS born
    FROM account ANTI JOIN last_deletes USING (account_id)
    UNION ALL
    SELECT account_id, email, users_count_limit, devices_limit, create_date,
        seq
    FROM statements LEFT JOIN last_deletes USING (account_id)
    WHERE op = 'insert' AND email IS NOT NULL AND account_id IS NOT NULL
        AND coalesce(seq > deleted_at, account_id NOT IN (SELECT account_id FROM account))
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq) = 1
),
replayed AS (
    SELECT
        b.account_id,
        any_value(b.email) AS email,
        coalesce(
            arg_max([s.users_count_limit], seq)
                FILTER (op = 'insert' OR op = 'update' AND 'users_count_limit' IN assigned),
            any_value([b.users_count_limit])
        )[1] AS users_count_limit,
        coalesce(
            arg_max([s.devices_limit], seq)
                FILTER (op = 'insert' OR op = 'update' AND 'devices_limit' IN assigned),
            any_value([b.devices_limit])
        )[1] AS devices_limit,
        any_value(b.create_date) AS create_date
    FROM births b
    LEFT JOIN statements s ON s.account_id = b.account_id AND coalesce(seq > born, true)
    GROUP BY b.account_id
)
SELECT * REPLACE (
    users_count_limit::SMALLINT AS users_count_limit, devices_limit::SMALLINT AS devices_limit
)
FROM replayed
