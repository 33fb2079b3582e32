-- Requests are admitted while stored and admitted devices stay within the account's limit.
WITH requests AS (
    SELECT DISTINCT *, coalesce(
        length(email) <= 100 AND chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20, false
    ) AS valid
    FROM device_request
),
screened AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN chip_id IN (SELECT chip_id FROM device)
            OR seq > min(seq) OVER (PARTITION BY valid, chip_id) THEN 'duplicate' END AS fault
    FROM requests
),
accounts AS (
    SELECT email, account_id, devices_limit - count(device_id) AS room
    FROM account LEFT JOIN device USING (account_id) GROUP BY email, account_id, devices_limit
    UNION ALL
    SELECT
        email,
        (SELECT coalesce(max(account_id), 0) FROM account) + row_number() OVER (ORDER BY min(seq)),
        5
    FROM screened ANTI JOIN account USING (email) WHERE fault IS NULL GROUP BY email
),
decided AS (
    SELECT seq, email, account_id, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY fault, email ORDER BY seq) <= room THEN 'admitted'
        ELSE 'quota_exceeded' END) AS status
    FROM screened LEFT JOIN accounts USING (email)
)
SELECT
    seq, email, status,
    CASE WHEN status = 'admitted' THEN account_id END AS account_id,
    CASE WHEN status = 'admitted' THEN (SELECT coalesce(max(device_id), 0) FROM device)
        + row_number() OVER (PARTITION BY status ORDER BY seq) END AS device_id
FROM decided
