-- Devices with their owner's email.
SELECT chip_id, email, device_name, device_type FROM device JOIN account USING (account_id)
