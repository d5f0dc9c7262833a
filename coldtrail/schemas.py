"""Declared schemas.  Nothing in the package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS, DT = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                         T.BooleanType(), T.TimestampType(), T.DateType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One telemetry message as published by a sensor gateway.
PAYLOAD_FIELDS = [
    ("event_id", S), ("device_id", S), ("event_time", S), ("replay_sent_at", S),
    ("temperature_c", D), ("door_open", B), ("battery_pct", I),
    ("location_lat", D), ("location_lon", D),
]
CORRUPT_COLUMN = "_corrupt_record"
PAYLOAD = struct(*PAYLOAD_FIELDS, (CORRUPT_COLUMN, S))
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

# Topic records, as a topic reader delivers them.
MESSAGES = struct(("partition", I), ("offset", L), ("timestamp", TS), ("value", T.BinaryType()))

# Device to facility lookup.
LOOKUP_FIELDS = [
    ("device_id", S), ("facility_id", S), ("facility_name", S), ("district", S), ("state", S),
    ("min_temp_c", D), ("max_temp_c", D), ("storage_type", S),
]
LOOKUP = struct(*LOOKUP_FIELDS)
LOOKUP_COLUMNS = [name for name, _ in LOOKUP_FIELDS]
ENRICH_COLUMNS = LOOKUP_COLUMNS[1:]

CLASSIFIED_COLUMNS = [
    "partition", "offset", "kafka_ingest_ts", "raw_payload", *PAYLOAD_COLUMNS,
    "event_ts", "invalid_reason",
]

PROCESSED_COLUMNS = [
    "event_id", "device_id", "partition", "offset", "kafka_ingest_ts", "raw_payload",
    "event_time", "replay_sent_at", "event_ts", "temperature_c", "door_open", "battery_pct",
    "location_lat", "location_lon", *ENRICH_COLUMNS, "breach_status", "ingest_delay_seconds",
    "event_date",
]
PROCESSED = struct(
    ("event_id", S), ("device_id", S), ("partition", I), ("offset", L), ("kafka_ingest_ts", TS),
    ("raw_payload", S), ("event_time", S), ("replay_sent_at", S), ("event_ts", TS),
    ("temperature_c", D), ("door_open", B), ("battery_pct", I), ("location_lat", D),
    ("location_lon", D), *LOOKUP_FIELDS[1:], ("breach_status", S),
    ("ingest_delay_seconds", D), ("event_date", DT),
)

QUARANTINE_COLUMNS = [
    "raw_payload", "kafka_ingest_ts", "partition", "offset", *PAYLOAD_COLUMNS,
    "invalid_reason", "event_date",
]
QUARANTINE = struct(
    ("raw_payload", S), ("kafka_ingest_ts", TS), ("partition", I), ("offset", L),
    *PAYLOAD_FIELDS, ("invalid_reason", S), ("event_date", DT),
)

WINDOW = T.StructType([T.StructField("start", TS, True), T.StructField("end", TS, True)])

# One micro-batch of a stream job, as the job records it.
BATCH_RECORDS = struct(
    ("run_id", S), ("role", S), ("process_started_at", TS), ("batch_id", L), ("trigger_at", TS),
    ("input_count", L), ("valid_count", L), ("invalid_count", L), ("deduplicated_count", L),
    ("breach_count", L), ("processed_count", L), ("avg_latency_seconds", D), ("p95_latency_seconds", D),
    ("p99_latency_seconds", D), ("duration_seconds", D), ("states_written", L),
    ("event_time_lag_p95_seconds", D), ("watermark_delay_seconds", D),
)

# Scraped metric samples of the stream processes.
METRIC_SAMPLES = struct(("run_id", S), ("instance", S), ("ts", TS), ("name", S), ("value", D))

# Device-level breach windows, the audit's window input.
DEVICE_WINDOWS = struct(
    ("event_date", S), ("window", WINDOW), ("facility_id", S), ("device_id", S),
    ("total_records", L), ("breach_records", L),
)

# Facility breach windows, as the stream archives them.
BREACH_WINDOWS = T.StructType([
    T.StructField("window", WINDOW, True),
    *struct(("facility_id", S), ("facility_name", S), ("total_records", L), ("breach_records", L), ("breach_rate", D)).fields,
])

# Columns the daily reports need from each archive.
FACILITY_REPORT_INPUT = struct(
    ("event_date", DT), ("facility_id", S), ("facility_name", S), ("device_id", S),
    ("temperature_c", D), ("breach_status", S),
)
DEVICE_REPORT_INPUT = struct(
    ("event_date", DT), ("facility_id", S), ("facility_name", S), ("district", S),
    ("state", S), ("storage_type", S), ("device_id", S), ("temperature_c", D),
    ("breach_status", S),
)
REJECT_REPORT_INPUT = struct(("event_date", S), ("invalid_reason", S))
WINDOW_REPORT_INPUT = struct(("event_date", S), ("facility_id", S), ("device_id", S))

# Metrics parsed from a final metrics scrape, in report order.
SNAPSHOT_FIELDS = [
    ("processed_events", L), ("invalid_events", L), ("deduplicated_events", L),
    ("breach_events", L), ("avg_end_to_end_latency_seconds", D),
    ("p95_end_to_end_latency_seconds", D), ("p99_end_to_end_latency_seconds", D),
    ("event_time_lag_p95_seconds", D), ("ingest_to_state_p95_seconds", D),
    ("hot_batch_duration_seconds", D), ("cold_batch_duration_seconds", D),
    ("observed_throughput_eps", D), ("pod_restart_count", D), ("queries_active", D),
    ("cumulative_processed_events", L), ("watermark_delay_seconds", D),
    ("consumer_lag_records", L),
]
SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]
