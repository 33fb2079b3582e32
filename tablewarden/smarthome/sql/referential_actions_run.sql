-- An account goes with the first delete whose action can be carried out.
WITH gone AS (
    SELECT account_id, arg_min(fk_action, seq) AS applied
    FROM account_change c
    WHERE op = 'delete' AND account_id <> 1 AND account_id IN (SELECT account_id FROM account)
        AND (
            fk_action IN ('cascade', 'set_null')
            OR fk_action = 'set_default' AND 1 IN (SELECT account_id FROM account)
            OR fk_action IN ('set_default', 'no_action')
                AND NOT EXISTS (SELECT 1 FROM device d WHERE d.account_id = c.account_id)
        )
    GROUP BY account_id
)
SELECT 'account' AS entity, account_id AS id, NULL::BIGINT AS owner_id
FROM account ANTI JOIN gone USING (account_id)
UNION ALL
SELECT 'device', device_id,
    CASE applied WHEN 'set_null' THEN NULL WHEN 'set_default' THEN 1 ELSE account_id END
FROM device LEFT JOIN gone USING (account_id)
WHERE applied IS DISTINCT FROM 'cascade'
