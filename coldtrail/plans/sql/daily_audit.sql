-- Audit-day summary.
{readings}
SELECT * FROM audit_daily
