-- Targeted accounts; one device among them refuses the delete of all.
WITH targeted AS (
    SELECT * FROM account
    WHERE account_id IN (SELECT account_id FROM account_change WHERE op = 'delete')
)
SELECT
    account_id, email, count(device_id) AS blocking_devices,
    CASE WHEN max(count(device_id)) OVER () > 0 THEN 'refused' ELSE 'deleted' END AS outcome
FROM targeted LEFT JOIN device USING (account_id) GROUP BY account_id, email
