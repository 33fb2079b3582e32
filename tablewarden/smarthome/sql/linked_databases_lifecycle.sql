-- Each email's first five devices, without speakers and without those named alice.
WITH requests AS (
    SELECT DISTINCT *, coalesce(
        length(email) <= 100 AND chip_id = upper(chip_id) AND length(chip_id) <= 16
        AND device_type IN (1, 2, 3) AND coalesce(length(device_name), 0) <= 20, false
    ) AS valid
    FROM device_request
),
firsts AS (SELECT * FROM requests WHERE valid QUALIFY seq = min(seq) OVER (PARTITION BY chip_id)),
admitted AS (SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) <= 5),
accounts AS (
    SELECT row_number() OVER (ORDER BY min(seq)) AS account_id, email FROM admitted GROUP BY email
),
devices AS (SELECT row_number() OVER (ORDER BY seq) AS device_id, * FROM admitted),
remaining AS (SELECT * FROM devices WHERE device_type <> 1 AND device_name IS DISTINCT FROM 'alice')
SELECT account_id, email, device_id, chip_id, device_name, device_type::SMALLINT AS device_type
FROM accounts LEFT JOIN remaining USING (email)
