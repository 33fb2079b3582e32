-- Each account walked through its key changes, one move at a time.
WITH RECURSIVE moves AS (
    SELECT DISTINCT seq, account_id AS source, new_account_id AS target FROM account_change
    WHERE op = 'update' AND 'account_id' IN assigned AND new_account_id IS NOT NULL
),
walk AS (
    SELECT
        account_id, account_id AS final_account_id, 0::BIGINT AS move_count,
        NULL::BIGINT AS last_seq
    FROM account
    UNION ALL
    SELECT account_id, arg_min(target, seq), move_count + 1, min(seq)
    FROM walk JOIN moves ON source = final_account_id AND coalesce(seq > last_seq, true)
    GROUP BY account_id, move_count
)
SELECT * FROM walk QUALIFY move_count = max(move_count) OVER (PARTITION BY account_id)
