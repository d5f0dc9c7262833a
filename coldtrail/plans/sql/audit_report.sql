-- All audit days, newest first.
{readings}
SELECT * FROM audit_daily ORDER BY event_date DESC
