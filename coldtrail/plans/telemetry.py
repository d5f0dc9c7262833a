"""Telemetry ingest jobs over the ``sensor_messages`` topic table and ``device_registry``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import ingest
from coldtrail.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_registry")


def classify_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record parsed and validated, with the first failing rule."""
    return ingest.classify_messages(messages(spark, root))


def device_registry_load(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows with their load status; ambiguous device ids are rejected."""
    return ingest.load_device_registry(registry(spark, root))


def lookup(spark: SparkSession, root: str) -> DataFrame:
    return ingest.device_lookup(registry(spark, root))


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.split_valid(classify_messages(spark, root))[0]


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings, one per event id, earliest arrival kept."""
    return ingest.deduplicate_events(valid_messages(spark, root))


def processed_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid, deduplicated readings of known devices, enriched and classified."""
    return ingest.processed_events(deduplicate_events(spark, root), lookup(spark, root))


def processed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Processed events without their raw text, for reports: the text, by far the widest
    column, stays out of the shuffles."""
    valid = valid_messages(spark, root).drop("raw_payload")
    return ingest.processed_events(ingest.deduplicate_events(valid), lookup(spark, root))


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """All rejected messages with their reason."""
    return ingest.quarantine_rows(ingest.message_outcomes(classify_messages(spark, root), lookup(spark, root)))


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Devices that send valid readings but have no usable lookup row."""
    return ingest.lookup_coverage(classify_messages(spark, root), lookup(spark, root))


def clock_skew_check(spark: SparkSession, root: str, max_skew_seconds: float = 300.0) -> DataFrame:
    """Valid readings dated too far ahead of their ingest time."""
    return ingest.clock_skew(classify_messages(spark, root), max_skew_seconds)
