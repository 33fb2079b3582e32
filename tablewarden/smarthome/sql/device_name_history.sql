-- Each device's names, from the stored one up to its first delete.
WITH deaths AS (
    SELECT device_id, min(seq) AS died FROM device_change WHERE op = 'delete' GROUP BY device_id
),
namings AS (
    SELECT device_id, device_name, NULL::BIGINT AS seq FROM device
    UNION
    SELECT device_id, device_name, seq FROM device_change SEMI JOIN device USING (device_id)
    WHERE op = 'update' AND 'device_name' IN assigned
),
versions AS (
    SELECT * FROM namings LEFT JOIN deaths USING (device_id) WHERE (seq > died) IS NOT TRUE
    QUALIFY seq IS NULL OR device_name IS DISTINCT FROM
        lag(device_name) OVER (PARTITION BY device_id ORDER BY seq NULLS FIRST)
)
SELECT
    device_id, row_number() OVER life AS version, device_name, seq AS from_seq,
    coalesce(lead(seq) OVER life, died) AS to_seq
FROM versions WINDOW life AS (PARTITION BY device_id ORDER BY seq NULLS FIRST)
