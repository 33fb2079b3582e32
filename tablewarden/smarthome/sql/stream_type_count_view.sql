-- Named devices per type after the whole feed.
WITH statements AS (
    SELECT * FROM device_change
    WHERE NOT (op = 'update' AND list_has_any(assigned, ['chip_id', 'device_type', 'powered_by']))
),
last_deletes AS (
    SELECT device_id, max(seq) AS deleted_at FROM statements WHERE op = 'delete' GROUP BY ALL
),
births AS (
    SELECT device_id, device_type, device_name,
        NULL AS born
    FROM device ANTI JOIN last_deletes USING (device_id)
    UNION ALL
    SELECT device_id, device_type, device_name,
        seq
    FROM statements LEFT JOIN last_deletes USING (device_id)
    WHERE op = 'insert' AND device_type IN (1, 2, 3) AND device_id IS NOT NULL
        AND coalesce(seq > deleted_at, device_id NOT IN (SELECT device_id FROM device))
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY seq) = 1
),
replayed AS (
    SELECT
        b.device_id,
        any_value(b.device_type) AS device_type,
        coalesce(
            arg_max([s.device_name], seq)
                FILTER (op = 'update' AND 'device_name' IN assigned),
            any_value([b.device_name])
        )[1] AS device_name
    FROM births b
    LEFT JOIN statements s ON s.device_id = b.device_id AND coalesce(seq > born, true)
    GROUP BY b.device_id
)
SELECT device_type::SMALLINT AS type, count(device_name) AS count FROM replayed GROUP BY ALL
