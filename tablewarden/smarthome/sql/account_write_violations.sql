-- One row per account statement and rule that a written value breaks.
WITH statements AS (
    SELECT *, CASE op
        WHEN 'insert' THEN ['account_id', 'email', 'users_count_limit', 'devices_limit']
        WHEN 'update' THEN assigned END AS written
    FROM account_change
),
rules AS (
    SELECT seq, op, written, unnest([
        {'name': 'account_id', 'fault': 'null',
            'broken': CASE op WHEN 'update' THEN new_account_id ELSE account_id END IS NULL},
        {'name': 'email', 'fault': 'null', 'broken': email IS NULL},
        {'name': 'email', 'fault': 'length', 'broken': length(email) > 100},
        {'name': 'email', 'fault': 'suffix',
            'broken': email NOT LIKE '%.ru' AND email NOT LIKE '%.com'},
        {'name': 'users_count_limit', 'fault': 'range',
            'broken': users_count_limit NOT BETWEEN 0 AND 255},
        {'name': 'devices_limit', 'fault': 'range', 'broken': devices_limit NOT BETWEEN 0 AND 255}
    ], recursive := true)
    FROM statements
)
SELECT DISTINCT seq, op, name || '_' || fault AS rule
FROM rules WHERE broken AND list_contains(written, name)
