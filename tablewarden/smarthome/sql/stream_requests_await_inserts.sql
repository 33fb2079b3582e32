-- Requests by when their email's account opened: stored, within 72 hours, or not in time.
WITH openings AS (
    SELECT * FROM (
        SELECT email, account_id, NULL AS opened_at FROM account
        UNION ALL
        SELECT email, account_id, sent_at FROM account_change
        WHERE op = 'insert' AND account_id IS NOT NULL AND sent_at IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY opened_at NULLS FIRST, account_id) = 1
),
judged AS (
    SELECT DISTINCT seq, email, account_id,
        CASE WHEN email LIKE '%.ru' THEN 'ru' WHEN email LIKE '%.com' THEN 'com' END AS fragment,
        CASE
            WHEN fragment IS NULL THEN 'unrouted'
            WHEN sent_at IS NULL THEN 'untimed'
            WHEN account_id IS NULL THEN 'expired'
            WHEN coalesce(opened_at <= sent_at, true) THEN 'routed'
            WHEN epoch_us(opened_at) - epoch_us(sent_at) <= 72 * 3600e6 THEN 'routed_late'
            ELSE 'expired'
        END AS status
    FROM device_request LEFT JOIN openings USING (email)
)
SELECT seq, email, status,
    IF(status LIKE 'routed%', account_id, NULL) AS account_id,
    IF(status LIKE 'routed%', fragment, NULL) AS fragment
FROM judged
