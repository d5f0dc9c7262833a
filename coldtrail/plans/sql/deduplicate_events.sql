-- Valid readings, one per event id: the earliest arrival.
{readings}
SELECT event_id, partition, "offset", kafka_ingest_ts, raw_payload, device_id, event_time, replay_sent_at, temperature_c, door_open, battery_pct, location_lat, location_lon, event_ts, invalid_reason FROM dedup
