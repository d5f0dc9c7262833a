-- Per date: breaching device-windows, facilities, repeat offenders.
{readings}
SELECT * FROM audit
