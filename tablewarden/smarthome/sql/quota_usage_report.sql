-- Each account's devices against its limit, and its waiting requests.
WITH counted AS (
    SELECT
        *,
        (SELECT count(*) FROM device d WHERE d.account_id = a.account_id) AS device_count,
        (SELECT count(DISTINCT seq) FROM device_request r WHERE r.email = a.email) AS pending
    FROM account a
)
SELECT
    account_id, devices_limit, device_count,
    greatest(devices_limit - device_count, 0) AS free_slots,
    CASE WHEN devices_limit IS NULL THEN 'blocked' WHEN device_count > devices_limit THEN 'over'
        WHEN device_count = devices_limit THEN 'full' ELSE 'open' END AS state,
    pending AS pending_requests
FROM counted
