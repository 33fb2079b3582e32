-- The view after the requests are added, some accounts emptied and .ru devices renamed.
WITH requests AS (
    SELECT DISTINCT *, coalesce(
        length(email) <= 100 AND chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20, false
    ) AS valid
    FROM device_request
),
firsts AS (
    SELECT * FROM requests WHERE valid AND chip_id NOT IN (SELECT chip_id FROM device)
    QUALIFY seq = min(seq) OVER (PARTITION BY chip_id)
),
keyed AS (
    SELECT *, (SELECT coalesce(max(device_id), 0) FROM device)
        + row_number() OVER (ORDER BY seq) AS new_id
    FROM firsts
),
shown AS (
    SELECT chip_id, email, device_name, device_type, powered_by
    FROM device JOIN account USING (account_id)
    UNION ALL
    SELECT
        chip_id, email,
        CASE WHEN device_name = 'Device' THEN 'Device ' || new_id ELSE device_name END,
        device_type::SMALLINT, powered_by
    FROM keyed
),
targeted AS (
    SELECT * FROM account
    WHERE account_id IN (SELECT account_id FROM account_change WHERE op = 'delete')
)
SELECT * REPLACE (
    CASE WHEN email LIKE '%.ru' THEN 'favourite device' ELSE device_name END AS device_name
)
FROM shown ANTI JOIN targeted USING (email)
