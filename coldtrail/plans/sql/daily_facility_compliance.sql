-- Facility-day compliance.
{readings}
SELECT * FROM facility_daily
