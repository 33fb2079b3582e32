-- Email and user limit of every account.
SELECT email, users_count_limit FROM account
