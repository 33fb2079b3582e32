-- Whether the view of owned speakers on mains power would show each line.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN 'powered_by' IN omitted THEN false ELSE powered_by END AS powered_by,
        CASE WHEN 'account_id' IN omitted THEN 1 ELSE account_id END AS account_id
    )
    FROM device_import
)
SELECT line_id, CASE
    WHEN (device_type = 1 AND NOT powered_by) IS NOT TRUE THEN 'filtered_out'
    WHEN account_id IN (SELECT account_id FROM account) THEN 'accepted'
    ELSE 'missing_parent' END AS status
FROM filled
