-- Every insert within a transaction, with the key that it drew and what became of it.
WITH ends AS (
    SELECT txn_id, min(seq) AS end_seq, arg_min(op, seq) AS end_op
    FROM device_change WHERE op IN ('commit', 'rollback') GROUP BY txn_id
),
inserts AS (
    SELECT DISTINCT seq, txn_id, chip_id,
        CASE
            WHEN end_op IS NULL THEN 'open'
            WHEN end_op = 'rollback' THEN 'rolled_back'
            WHEN (
                chip_id = upper(chip_id) AND length(chip_id) <= 16 AND device_type IN (1, 2, 3)
                AND coalesce(length(device_name), 0) <= 20
            ) IS NOT TRUE THEN 'invalid'
        END AS fault
    FROM device_change LEFT JOIN ends USING (txn_id)
    WHERE op = 'insert' AND coalesce(seq < end_seq, true)
)
SELECT seq, txn_id,
    row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(device_id), 0) FROM device)
        AS device_id,
    chip_id,
    CASE
        WHEN fault NOTNULL THEN fault
        WHEN chip_id IN (SELECT chip_id FROM device) THEN 'duplicate'
        WHEN seq > min(seq) OVER (PARTITION BY chip_id, fault) THEN 'duplicate'
        ELSE 'stored'
    END AS status
FROM inserts
