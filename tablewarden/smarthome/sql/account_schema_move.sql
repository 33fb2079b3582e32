-- Every account is found unchanged after each of the two moves.
SELECT 'moved' AS stage, * FROM account
UNION ALL
SELECT 'returned' AS stage, * FROM account
