-- Each transaction's statements, its first failure and its outcome.
WITH ends AS (
    SELECT txn_id, min(seq) AS end_seq, arg_min(op, seq) AS end_op
    FROM device_change WHERE op IN ('commit', 'rollback') GROUP BY txn_id
),
statements AS (
    SELECT DISTINCT txn_id, seq, op, device_id, assigned
    FROM device_change LEFT JOIN ends USING (txn_id)
    WHERE op IN ('insert', 'update', 'delete') AND coalesce(seq < end_seq, true)
),
decided AS (
    SELECT txn_id, seq, CASE op
        WHEN 'update' THEN list_has_any(assigned, ['chip_id', 'device_type', 'powered_by'])
        WHEN 'insert' THEN device_id IS NULL OR coalesce(
            lag(nullif(op, 'update') IGNORE NULLS)
                OVER (PARTITION BY txn_id, device_id ORDER BY seq) = 'insert',
            device_id IN (SELECT device_id FROM device)
        ) END AS fails
    FROM statements
)
SELECT
    txn_id, count(seq) AS statement_count, min(seq) FILTER (fails) AS failed_seq,
    CASE WHEN failed_seq IS NOT NULL THEN 'failed' WHEN end_op = 'commit' THEN 'committed'
        WHEN end_op = 'rollback' THEN 'rolled_back' ELSE 'open' END AS outcome
FROM (SELECT DISTINCT txn_id FROM device_change)
LEFT JOIN ends USING (txn_id)
LEFT JOIN decided USING (txn_id)
GROUP BY txn_id, end_op
