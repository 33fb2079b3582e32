-- Every request with its account, if it has one.
SELECT seq, email, account_id, devices_limit FROM device_request LEFT JOIN account USING (email)
