-- Requests with the keys that they get, issued in order of first appearance.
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
    SELECT email, account_id, create_date FROM account
    UNION ALL
    SELECT
        email,
        (SELECT coalesce(max(account_id), 0) FROM account) + row_number() OVER (ORDER BY min(seq)),
        DATE '2025-04-01'
    FROM screened ANTI JOIN account USING (email) WHERE fault IS NULL GROUP BY email
)
SELECT
    seq, s.email, chip_id, coalesce(fault, 'inserted') AS status, account_id, create_date,
    CASE WHEN fault IS NULL THEN (SELECT coalesce(max(device_id), 0) FROM device)
        + row_number() OVER (PARTITION BY fault ORDER BY seq) END AS device_id
FROM screened s LEFT JOIN accounts a ON a.email = CASE WHEN fault IS NULL THEN s.email END
