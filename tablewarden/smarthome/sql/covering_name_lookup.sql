-- Type and power source of the devices with the default name.
SELECT device_type, powered_by FROM device WHERE device_name = 'Device'
