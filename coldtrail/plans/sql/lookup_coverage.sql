-- Device ids with valid readings but no usable lookup row.
{readings}
SELECT device_id, count(*) AS events, count(DISTINCT event_id) AS distinct_event_ids, min(kafka_ingest_ts) AS first_seen, max(kafka_ingest_ts) AS last_seen FROM valid WHERE device_id NOT IN (SELECT device_id FROM lookup) GROUP BY device_id
