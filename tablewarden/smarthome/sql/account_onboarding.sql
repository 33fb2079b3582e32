-- Each unknown email, with the account that its first request by a known user opens.
WITH asking AS (
    SELECT DISTINCT seq, email FROM device_request ANTI JOIN account USING (email)
    WHERE length(email) <= 100
),
opening AS (
    SELECT * FROM asking JOIN write_sender USING (seq) SEMI JOIN app_user USING (user_id)
    WHERE login_date IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY email)
),
named AS (SELECT account_id FROM account UNION ALL SELECT account_id FROM account_user),
opened AS (
    SELECT *, DATE '2025-04-01' AS create_date,
        row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(account_id), 0) FROM named)
            AS account_id
    FROM opening
)
SELECT email, IF(seq IS NULL, 'missing_sender', 'opened') AS status, seq, account_id,
    user_id AS creator_id, login_date AS last_login_date, create_date, user_id AS member_id
FROM (SELECT DISTINCT email FROM asking) LEFT JOIN opened USING (email)
