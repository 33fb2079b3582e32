-- One new account per unknown email, keyed in order of its first request.
SELECT
    email, 5::SMALLINT AS users_count_limit, 5::SMALLINT AS devices_limit,
    DATE '2025-04-01' AS create_date,
    (SELECT coalesce(max(account_id), 0) FROM account)
        + row_number() OVER (ORDER BY min(seq)) AS account_id
FROM device_request ANTI JOIN account USING (email) WHERE length(email) <= 100 GROUP BY email
