-- The 20 facility-days with the highest breach percentage.
{readings}
SELECT event_date, facility_id, facility_name, total_processed_events, breach_events, safe_events, breach_rate_pct, unique_devices_seen FROM facility_daily ORDER BY breach_rate_pct DESC, total_processed_events DESC, event_date DESC, facility_id, facility_name LIMIT 20
