-- Accounts that share an email once case and trailing spaces are dropped.
SELECT
    account_id, email, lower(rtrim(email, ' ')) AS folded_email,
    count(*) OVER alike AS group_size, min(account_id) OVER alike AS first_account_id
FROM account
WINDOW alike AS (PARTITION BY lower(rtrim(email, ' ')))
QUALIFY group_size > 1
