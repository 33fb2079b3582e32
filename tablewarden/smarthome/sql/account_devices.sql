-- Owned devices with their owner's email.
SELECT email, chip_id, device_name, device_type, powered_by
FROM device JOIN account USING (account_id)
