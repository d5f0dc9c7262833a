-- Each device's newest processed reading.
{readings}
SELECT device_id, event_id, partition, "offset", kafka_ingest_ts, raw_payload, event_time, replay_sent_at, event_ts, temperature_c, door_open, battery_pct, location_lat, location_lon, facility_id, facility_name, district, state, min_temp_c, max_temp_c, storage_type, breach_status, ingest_delay_seconds, event_date FROM latest
