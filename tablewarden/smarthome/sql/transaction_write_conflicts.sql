-- First writes to a device that fall within another transaction's hold on it.
WITH ends AS (
    SELECT txn_id, min(seq) AS end_seq, arg_min(op, seq) AS end_op
    FROM device_change WHERE op IN ('commit', 'rollback') GROUP BY txn_id
),
holds AS (
    SELECT device_id, txn_id, end_seq, end_op, min(seq) AS seq
    FROM device_change LEFT JOIN ends USING (txn_id)
    WHERE op IN ('insert', 'update', 'delete') AND coalesce(seq < end_seq, true) GROUP BY ALL
)
SELECT
    w.seq, w.txn_id, device_id, h.txn_id AS holder_txn_id, h.end_seq AS held_until,
    coalesce(h.end_op = 'commit', false) AS holder_committed
FROM holds w JOIN holds h USING (device_id)
WHERE h.seq < w.seq AND coalesce(h.end_seq > w.seq, true)
QUALIFY
    row_number() OVER (PARTITION BY w.seq ORDER BY h.end_seq DESC NULLS FIRST, h.txn_id DESC) = 1
