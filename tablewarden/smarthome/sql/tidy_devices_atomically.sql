-- Devices with orphans adopted and default names numbered, unless the result breaks a rule.
WITH tidied AS (
    SELECT * REPLACE (
        CASE WHEN device_name = 'Device' THEN 'Device ' || device_id ELSE device_name END
            AS device_name,
        CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account)
            THEN 1 ELSE account_id END AS account_id
    )
    FROM device
),
faults AS (
    SELECT 1 FROM tidied
    WHERE length(device_name) > 20
        OR account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account)
)
SELECT * FROM tidied WHERE NOT EXISTS (FROM faults)
UNION ALL
SELECT * FROM device WHERE EXISTS (FROM faults)
