WITH records AS (
  SELECT DISTINCT partition, "offset", "timestamp", value FROM sensor_messages),
texts AS (
  SELECT partition, "offset", "timestamp" AS kafka_ingest_ts,
    CASE WHEN value IS NULL THEN NULL
         WHEN try(decode(value)) IS NOT NULL THEN decode(value)
         ELSE decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'),
                lambda x: CASE WHEN x >= '80' THEN 'EFBFBD' ELSE x END), ''))) END AS raw_payload
  FROM records),
parsed AS (
  SELECT *, trim(raw_payload, ' ' || chr(9) || chr(10) || chr(13)) AS t,
    CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ' || chr(9) || chr(10) || chr(13)) <> ''
              AND json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' THEN raw_payload END AS j
  FROM texts),
fields AS (
  SELECT partition, "offset", kafka_ingest_ts, raw_payload,
    (t IS NOT NULL AND t <> '' AND (j IS NULL
      OR coalesce(json_type(j, '$.temperature_c') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
      OR coalesce(json_type(j, '$.location_lat') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
      OR coalesce(json_type(j, '$.location_lon') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
      OR coalesce(json_type(j, '$.door_open') NOT IN ('NULL', 'BOOLEAN'), false)
      OR coalesce(json_type(j, '$.battery_pct') NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
      OR coalesce(TRY_CAST(json_extract(j, '$.battery_pct') AS INTEGER) IS NULL
                  AND json_type(j, '$.battery_pct') IN ('BIGINT', 'UBIGINT'), false))) AS corrupt,
    CASE WHEN json_type(j, '$.event_id') <> 'NULL' THEN json_extract_string(j, '$.event_id') END AS event_id,
    CASE WHEN json_type(j, '$.device_id') <> 'NULL' THEN json_extract_string(j, '$.device_id') END AS device_id,
    CASE WHEN json_type(j, '$.event_time') <> 'NULL' THEN json_extract_string(j, '$.event_time') END AS event_time,
    CASE WHEN json_type(j, '$.replay_sent_at') <> 'NULL' THEN json_extract_string(j, '$.replay_sent_at') END AS replay_sent_at,
    TRY_CAST(json_extract(j, '$.temperature_c') AS DOUBLE) AS temperature_c,
    TRY_CAST(json_extract(j, '$.door_open') AS BOOLEAN) AS door_open,
    TRY_CAST(json_extract(j, '$.battery_pct') AS INTEGER) AS battery_pct,
    TRY_CAST(json_extract(j, '$.location_lat') AS DOUBLE) AS location_lat,
    TRY_CAST(json_extract(j, '$.location_lon') AS DOUBLE) AS location_lon
  FROM parsed),
timed AS (
  SELECT *,
    CASE WHEN NOT corrupt AND regexp_matches(event_time, '^(\d{4}-\d{2}-\d{2})([T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
              AND (length(event_time) = 10 OR (substr(event_time, 12, 2) <= '23'
                   AND substr(event_time, 15, 2) <= '59' AND substr(event_time, 18, 2) <= '59'))
         THEN TRY_CAST(CASE WHEN length(event_time) = 10 THEN event_time || 'T00:00:00Z'
                            WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                            ELSE event_time || 'Z' END AS TIMESTAMPTZ) END AS event_ts
  FROM fields),
classified AS (
  SELECT partition, "offset", kafka_ingest_ts, raw_payload,
    CASE WHEN corrupt THEN NULL ELSE event_id END AS event_id, CASE WHEN corrupt THEN NULL ELSE device_id END AS device_id,
    CASE WHEN corrupt THEN NULL ELSE event_time END AS event_time, CASE WHEN corrupt THEN NULL ELSE replay_sent_at END AS replay_sent_at,
    CASE WHEN corrupt THEN NULL ELSE temperature_c END AS temperature_c, CASE WHEN corrupt THEN NULL ELSE door_open END AS door_open,
    CASE WHEN corrupt THEN NULL ELSE battery_pct END AS battery_pct, CASE WHEN corrupt THEN NULL ELSE location_lat END AS location_lat,
    CASE WHEN corrupt THEN NULL ELSE location_lon END AS location_lon, event_ts,
    CASE WHEN corrupt THEN 'corrupt_json'
         WHEN event_id IS NULL OR trim(event_id, ' ') = '' THEN 'missing_event_id'
         WHEN device_id IS NULL OR trim(device_id, ' ') = '' THEN 'missing_device_id'
         WHEN event_ts IS NULL THEN 'invalid_event_time'
         WHEN temperature_c IS NULL THEN 'missing_temperature_c'
         WHEN isnan(temperature_c) OR temperature_c < -20 OR temperature_c > 30 THEN 'temperature_c_out_of_range'
         WHEN door_open IS NULL THEN 'missing_door_open'
         WHEN battery_pct IS NULL THEN 'missing_battery_pct'
         WHEN battery_pct < 0 OR battery_pct > 100 THEN 'battery_pct_out_of_range' END AS invalid_reason
  FROM timed),
registry AS (SELECT DISTINCT * FROM device_registry),
lookup AS (
  SELECT * FROM registry WHERE device_id IN (SELECT device_id FROM registry GROUP BY device_id HAVING count(*) = 1)),
valid AS (SELECT * FROM classified WHERE invalid_reason IS NULL),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ingest_ts, partition, "offset") AS rn FROM valid)
  WHERE rn = 1),
processed AS (
  SELECT d.event_id, d.device_id, d.partition, d."offset", d.kafka_ingest_ts, d.raw_payload, d.event_time,
    d.replay_sent_at, d.event_ts, d.temperature_c, d.door_open, d.battery_pct, d.location_lat, d.location_lon,
    l.facility_id, l.facility_name, l.district, l.state, l.min_temp_c, l.max_temp_c, l.storage_type,
    CASE WHEN d.temperature_c < l.min_temp_c OR d.temperature_c > l.max_temp_c THEN 'breach' ELSE 'safe' END AS breach_status,
    (epoch_us(d.kafka_ingest_ts) - epoch_us(d.event_ts)) / 1000000.0 AS ingest_delay_seconds,
    CAST(timezone('UTC', d.event_ts) AS DATE) AS event_date
  FROM dedup d JOIN lookup l ON d.device_id = l.device_id),
rejects AS (
  SELECT * FROM classified WHERE invalid_reason IS NOT NULL
  UNION ALL
  SELECT * REPLACE ('unknown_device' AS invalid_reason) FROM dedup WHERE device_id NOT IN (SELECT device_id FROM lookup)),
quarantine AS (
  SELECT raw_payload, kafka_ingest_ts, partition, "offset", event_id, device_id, event_time, replay_sent_at,
    temperature_c, door_open, battery_pct, location_lat, location_lon, invalid_reason,
    CAST(timezone('UTC', CASE WHEN event_ts IS NOT NULL AND invalid_reason <> 'corrupt_json' THEN event_ts
                              ELSE kafka_ingest_ts END) AS DATE) AS event_date
  FROM rejects),
device_windows AS (
  SELECT strftime(timezone('UTC', w), '%Y-%m-%d') AS event_date,
    {'start': w, 'end': w + INTERVAL 5 MINUTE} AS "window", facility_id, device_id,
    count(*) AS total_records, count(*) FILTER (WHERE breach_status = 'breach') AS breach_records
  FROM (SELECT *, to_timestamp((epoch_us(event_ts) // 300000000) * 300) AS w FROM processed)
  GROUP BY w, facility_id, device_id HAVING count(*) FILTER (WHERE breach_status = 'breach') > 0),
facility_daily AS (
  SELECT event_date, facility_id, facility_name, count(*) AS total_processed_events,
    count(*) FILTER (WHERE breach_status = 'safe') AS safe_events,
    count(*) FILTER (WHERE breach_status = 'breach') AS breach_events,
    round_even(count(*) FILTER (WHERE breach_status = 'breach') / count(*) * 100.0 * 100, 0) / 100 AS breach_rate_pct,
    avg(temperature_c) AS avg_temperature_c, min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c, count(DISTINCT device_id) AS unique_devices_seen
  FROM processed GROUP BY event_date, facility_id, facility_name),
device_daily AS (
  SELECT event_date, facility_id, facility_name, district, state, storage_type, device_id,
    count(*) AS total_processed_events,
    count(*) FILTER (WHERE breach_status = 'safe') AS safe_events,
    count(*) FILTER (WHERE breach_status = 'breach') AS breach_events,
    round_even(count(*) FILTER (WHERE breach_status = 'breach') / count(*) * 100.0 * 100, 0) / 100 AS breach_rate_pct,
    avg(temperature_c) AS avg_temperature_c, min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c
  FROM processed GROUP BY event_date, facility_id, facility_name, district, state, storage_type, device_id),
breakdown AS (
  SELECT coalesce(CAST(event_date AS VARCHAR), '') AS event_date, count(invalid_reason) AS invalid_events_total,
    count(*) FILTER (WHERE invalid_reason = 'unknown_device') AS invalid_unknown_device,
    count(*) FILTER (WHERE invalid_reason IN ('corrupt_json', 'corrupt_payload')) AS invalid_corrupt_payload,
    count(*) FILTER (WHERE starts_with(invalid_reason, 'missing_')) AS invalid_missing_fields
  FROM quarantine GROUP BY 1),
audit AS (
  SELECT event_date, count(*) AS breach_window_count, count(DISTINCT facility_id) AS facilities_with_breaches,
    (SELECT count(*) FROM (SELECT device_id FROM device_windows x WHERE x.event_date = o.event_date
       AND device_id IS NOT NULL GROUP BY device_id HAVING count(*) > 1)) AS devices_with_repeated_breaches
  FROM device_windows o GROUP BY event_date),
audit_daily AS (
  SELECT coalesce(b.event_date, a.event_date) AS event_date,
    coalesce(b.invalid_events_total, 0) AS invalid_events_total, coalesce(b.invalid_unknown_device, 0) AS invalid_unknown_device,
    coalesce(b.invalid_corrupt_payload, 0) AS invalid_corrupt_payload, coalesce(b.invalid_missing_fields, 0) AS invalid_missing_fields,
    coalesce(a.breach_window_count, 0) AS breach_window_count, coalesce(a.facilities_with_breaches, 0) AS facilities_with_breaches,
    coalesce(a.devices_with_repeated_breaches, 0) AS devices_with_repeated_breaches
  FROM breakdown b FULL JOIN audit a ON b.event_date = a.event_date),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, kafka_ingest_ts DESC,
                                 "offset" DESC, partition DESC) AS rn FROM processed) WHERE rn = 1)
