-- Stored accounts, and a new one per valid unknown email in order of email.
SELECT * FROM account
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(account_id), 0) FROM account)
        + row_number() OVER (ORDER BY email) AS account_id,
    email, 5::SMALLINT AS users_count_limit, 5::SMALLINT AS devices_limit,
    DATE '2025-04-01' AS create_date
FROM device_request ANTI JOIN account USING (email) WHERE length(email) <= 100 GROUP BY email
