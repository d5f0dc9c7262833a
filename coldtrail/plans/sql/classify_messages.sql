-- Every topic record classified: payload fields, event time and the first failing rule.
{readings}
SELECT partition, "offset", kafka_ingest_ts, raw_payload, event_id, device_id, event_time, replay_sent_at, temperature_c, door_open, battery_pct, location_lat, location_lon, event_ts, invalid_reason FROM classified
