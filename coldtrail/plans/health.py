"""Per-micro-batch health of the stream job, recomputed from the topic table.

A micro-batch is a 30-second slot of broker ingest time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import health, ingest, state
from coldtrail.plans import telemetry
from coldtrail.sources.tables import read_table


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: input, valid, invalid, deduplicated, processed and breach counts."""
    return health.batch_counts(telemetry.classify_messages(spark, root).drop("raw_payload"), telemetry.lookup(spark, root))


def batch_scoped_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Processed readings when duplicates are removed only within each micro-batch."""
    valid = health.with_batch(telemetry.valid_messages(spark, root))
    dedup = ingest.deduplicate_events(valid, scope=("batch_id",))
    processed = ingest.processed_events(dedup, telemetry.lookup(spark, root), keep=("batch_id",))
    return processed.select("batch_id", "event_id", "partition", "offset", "device_id", "event_ts",
                            "temperature_c", "facility_id", "breach_status", "event_date")


def event_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: mean and p95 latency from producer send time to batch end."""
    return health.event_latency(telemetry.processed_readings(spark, root))


def state_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: device states written and their latency mean, p95 and p99."""
    readings = ingest.deduplicate_events(telemetry.valid_messages(spark, root).select("event_id", "device_id", "replay_sent_at", *state.RECENCY))
    # Only each device's newest reading in a batch meets the registry: joined with it, all readings of a
    # busy device would be sorted and held by one task.
    newest = state.latest_device_state(health.with_batch(readings), keys=("batch_id",))
    return health.latency_of_states(newest.join(telemetry.lookup(spark, root).select("device_id"), "device_id"))


def event_time_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: p95 lag of batch end behind event time, and the watermark delay."""
    return health.event_time_lag(telemetry.processed_readings(spark, root))


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Highest consumed offset per topic partition, rejects included."""
    return health.partition_offsets(telemetry.messages(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records not yet consumed at each end-offset poll, per partition."""
    return health.consumer_lag(telemetry.messages(spark, root), read_table(spark, root, "end_offsets"))


def batch_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_records")


def batch_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded batch: duration, states per second and events per second."""
    return health.batch_throughput(batch_records(spark, root))


def running_counters(spark: SparkSession, root: str) -> DataFrame:
    """Running event totals per run and role, with restarts counted."""
    return health.running_counters(batch_records(spark, root))


def latest_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the gauges a metrics endpoint would show after it."""
    return health.latest_gauges(batch_records(spark, root))
