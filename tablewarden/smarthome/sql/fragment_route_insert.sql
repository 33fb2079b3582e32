-- Account inserts are routed by email ending, and must be unique across both fragments.
WITH inserts AS (
    SELECT DISTINCT *,
        CASE WHEN email LIKE '%.ru' THEN 'ru' WHEN email LIKE '%.com' THEN 'com' END AS fragment
    FROM account_change WHERE op = 'insert'
),
checked AS (
    SELECT *, CASE
        WHEN fragment IS NULL THEN 'unrouted'
        WHEN account_id IS NULL OR length(email) > 100
            OR users_count_limit NOT BETWEEN 0 AND 255 THEN 'invalid' END AS fault
    FROM inserts
),
stored AS (SELECT * FROM account WHERE email LIKE '%.ru' OR email LIKE '%.com')
SELECT seq, account_id, email, fragment, coalesce(fault, CASE
    WHEN account_id IN (SELECT account_id FROM stored) OR email IN (SELECT email FROM stored)
        OR seq > min(seq) OVER (PARTITION BY fault, account_id)
        OR seq > min(seq) OVER (PARTITION BY fault, email) THEN 'duplicate'
    ELSE 'stored' END) AS status
FROM checked
