-- Device windows with at least one breach, dated by window start.
{readings}
SELECT * FROM device_windows
