-- Facility-days with a breach percentage above 10.
{readings}
SELECT facility_id, facility_name, breach_rate_pct, breach_events, total_processed_events, round(avg_temperature_c, 2) AS avg_temp_c, round(max_temperature_c, 2) AS max_temp_c, unique_devices_seen FROM facility_daily WHERE breach_rate_pct > 10 ORDER BY breach_rate_pct DESC, event_date DESC, facility_id, facility_name
