-- Accounts whose email ends in .ru, apart from case and trailing spaces.
SELECT account_id, email, email LIKE '%.ru' AS exactly
FROM account WHERE rtrim(email, ' ') ILIKE '%.ru'
