-- Valid readings dated more than 300 s after their ingest time.
{readings}
SELECT partition, "offset", event_id, device_id, event_ts, kafka_ingest_ts, (epoch_us(event_ts) - epoch_us(kafka_ingest_ts)) / 1000000.0 AS skew_seconds FROM valid WHERE epoch_us(event_ts) - epoch_us(kafka_ingest_ts) > 300000000
