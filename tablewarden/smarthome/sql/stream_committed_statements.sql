-- Statements that precede the commit of their transaction.
WITH ends AS (
    SELECT txn_id, min(seq) AS end_seq, arg_min(op, seq) AS end_op
    FROM device_change WHERE op IN ('commit', 'rollback') GROUP BY txn_id
)
SELECT DISTINCT seq, txn_id, op, device_id, end_seq AS commit_seq
FROM device_change JOIN ends USING (txn_id)
WHERE end_op = 'commit' AND seq < end_seq AND op IN ('insert', 'update', 'delete')
