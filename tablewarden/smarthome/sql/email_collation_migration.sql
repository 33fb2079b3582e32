-- Each set of emails that are equal but for case and trailing spaces, after its accounts merge.
WITH accounts AS (SELECT account_id, email, lower(rtrim(email, ' ')) AS folded FROM account),
kept AS (
    SELECT folded, min(account_id) AS account_id, arg_min(email, account_id) AS email,
        count(*) AS merged_accounts
    FROM accounts GROUP BY folded
),
children AS (
    SELECT folded, count(*) AS child_rows
    FROM (
        SELECT account_id FROM device
        UNION ALL SELECT account_id FROM account_user
        UNION ALL SELECT account_id FROM device_group
        UNION ALL SELECT account_id FROM plus_upgrade
    ) JOIN accounts USING (account_id)
    GROUP BY folded
),
requests AS (
    SELECT lower(rtrim(email, ' ')) AS folded, arg_min(email, seq) AS email,
        count(DISTINCT seq) AS request_count
    FROM device_request WHERE email IS NOT NULL GROUP BY folded
)
SELECT coalesce(kept.email, requests.email) AS email, account_id,
    coalesce(merged_accounts, 0) AS merged_accounts,
    coalesce(child_rows, 0) AS child_rows,
    coalesce(request_count, 0) AS request_count
FROM kept LEFT JOIN children USING (folded) FULL JOIN requests USING (folded)
