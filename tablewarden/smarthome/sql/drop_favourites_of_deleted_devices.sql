-- Favourites of devices that the feed doesn't delete.
SELECT * FROM favourite
ANTI JOIN (SELECT device_id FROM device_change WHERE op = 'delete') USING (device_id)
