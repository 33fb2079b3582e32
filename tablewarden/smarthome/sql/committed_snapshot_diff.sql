-- Devices that differ before and after the committed transactions.
WITH ends AS (
    SELECT txn_id, min(seq) AS end_seq, arg_min(op, seq) AS end_op
    FROM device_change WHERE op IN ('commit', 'rollback') GROUP BY txn_id
),
statements AS (
    SELECT *, rank() OVER (ORDER BY end_seq, seq) AS turn
    FROM device_change JOIN ends USING (txn_id) WHERE end_op = 'commit' AND seq < end_seq
),
last_deletes AS (
    SELECT device_id, max(turn) AS deleted_at FROM statements WHERE op = 'delete' GROUP BY ALL
),
births AS (
    SELECT device_id, chip_id, device_name, description, device_type, powered_by, account_id,
        NULL AS born
    FROM device ANTI JOIN last_deletes USING (device_id)
    UNION ALL
    SELECT device_id, chip_id, device_name, description, device_type, powered_by, account_id,
        turn
    FROM statements LEFT JOIN last_deletes USING (device_id)
    WHERE op = 'insert' AND device_id IS NOT NULL
        AND coalesce(turn > deleted_at, device_id NOT IN (SELECT device_id FROM device))
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY turn) = 1
),
replayed AS (
    SELECT
        b.device_id,
        coalesce(
            arg_max([s.chip_id], turn)
                FILTER (op = 'update' AND 'chip_id' IN assigned),
            any_value([b.chip_id])
        )[1] AS chip_id,
        coalesce(
            arg_max([s.device_name], turn)
                FILTER (op = 'update' AND 'device_name' IN assigned),
            any_value([b.device_name])
        )[1] AS device_name,
        coalesce(
            arg_max([s.description], turn)
                FILTER (op = 'update' AND 'description' IN assigned),
            any_value([b.description])
        )[1] AS description,
        coalesce(
            arg_max([s.device_type], turn)
                FILTER (op = 'update' AND 'device_type' IN assigned),
            any_value([b.device_type])
        )[1] AS device_type,
        coalesce(
            arg_max([s.powered_by], turn)
                FILTER (op = 'update' AND 'powered_by' IN assigned),
            any_value([b.powered_by])
        )[1] AS powered_by,
        coalesce(
            arg_max([s.account_id], turn)
                FILTER (op = 'update' AND 'account_id' IN assigned),
            any_value([b.account_id])
        )[1] AS account_id
    FROM births b
    LEFT JOIN statements s ON s.device_id = b.device_id AND coalesce(turn > born, true)
    GROUP BY b.device_id
),
compared AS (
    SELECT
        device_id,
        CASE WHEN a.device_id IS NULL THEN 'added' WHEN b.device_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        CASE WHEN a.device_id = b.device_id THEN concat_ws(
            ',',
            CASE WHEN a.chip_id IS DISTINCT FROM b.chip_id THEN 'chip_id' END,
            CASE WHEN a.device_name IS DISTINCT FROM b.device_name THEN 'device_name' END,
            CASE WHEN a.description IS DISTINCT FROM b.description THEN 'description' END,
            CASE WHEN a.device_type IS DISTINCT FROM b.device_type THEN 'device_type' END,
            CASE WHEN a.powered_by IS DISTINCT FROM b.powered_by THEN 'powered_by' END,
            CASE WHEN a.account_id IS DISTINCT FROM b.account_id THEN 'account_id' END
        ) END AS changed_columns,
        a.device_name AS name_before, b.device_name AS name_after
    FROM device a FULL JOIN replayed b USING (device_id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
