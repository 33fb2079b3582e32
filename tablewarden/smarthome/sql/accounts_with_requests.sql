-- Accounts with at least one request.
SELECT account_id, email, devices_limit FROM account SEMI JOIN device_request USING (email)
