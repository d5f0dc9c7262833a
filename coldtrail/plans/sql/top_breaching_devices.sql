-- The 15 device-days with the most breaching readings.
{readings}
SELECT device_id, facility_name, district, state, storage_type, breach_events, total_processed_events, breach_rate_pct, round(avg_temperature_c, 2) AS avg_temp_c, round(max_temperature_c, 2) AS max_temp_c FROM device_daily ORDER BY breach_events DESC, breach_rate_pct DESC, event_date DESC, device_id, facility_id LIMIT 15
