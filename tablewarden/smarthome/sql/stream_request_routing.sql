-- Each request once, in its fragment or among the rejects.
WITH routed AS (
    SELECT DISTINCT
        seq, email, chip_id,
        CASE WHEN email LIKE '%.ru' THEN 'ru' WHEN email LIKE '%.com' THEN 'com' END AS ending,
        CASE WHEN ending IS NULL THEN 'unrouted'
            WHEN account_id IS NULL THEN 'missing_parent' END AS reason
    FROM device_request LEFT JOIN account USING (email)
)
SELECT
    seq, email, chip_id, CASE WHEN reason IS NULL THEN ending ELSE 'rejects' END AS fragment, reason
FROM routed
