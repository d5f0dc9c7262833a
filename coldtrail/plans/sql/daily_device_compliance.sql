-- Device-day compliance.
{readings}
SELECT * FROM device_daily
