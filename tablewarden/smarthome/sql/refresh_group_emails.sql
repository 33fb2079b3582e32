-- Groups with their account's present email.
SELECT g.* REPLACE (coalesce(a.email, g.email) AS email)
FROM device_group g LEFT JOIN account a ON a.account_id = g.account_id
