"""Breach windows, device state and the daily compliance and audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.functions.timeparse import utc_date
from coldtrail.operators import ingest, reports, state
from coldtrail.plans import telemetry
from coldtrail.session import cut_lineage

# Defaults of the time-dependent jobs.
STATE_AS_OF = "2030-06-17 00:00:00"


def breach_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and 5-minute event-time window: readings, breaches, breach fraction."""
    return reports.breach_windows(telemetry.processed_readings(spark, root))


def device_breach_windows(spark: SparkSession, root: str) -> DataFrame:
    """Device windows with at least one breach, the audit's window input."""
    return reports.device_breach_windows(telemetry.processed_readings(spark, root))


def daily_facility_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Facility-day compliance summary."""
    return reports.daily_facility_compliance(telemetry.processed_readings(spark, root))


def daily_device_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Device-day compliance summary."""
    return reports.daily_device_compliance(telemetry.processed_readings(spark, root))


def invalid_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per date: rejects in total and in the audit buckets."""
    return reports.invalid_reason_breakdown(telemetry.quarantine_records(spark, root))


def breach_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per date: breaching device-windows, facilities and repeat offenders."""
    return reports.breach_audit(device_breach_windows(spark, root))


def daily_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit-day summary: reject counts joined with breach-window counts."""
    classified = telemetry.classify_messages(spark, root).drop("raw_payload")
    return reports.audit_outcomes(ingest.message_outcomes(classified, telemetry.lookup(spark, root)))


def facility_overview(spark: SparkSession, root: str) -> DataFrame:
    """The 20 facility-days with the highest breach percentage."""
    return reports.facility_overview(daily_facility_compliance(spark, root))


def top_breaching_devices(spark: SparkSession, root: str) -> DataFrame:
    """The 15 device-days with the most breaching readings."""
    return reports.top_breaching_devices(daily_device_compliance(spark, root))


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """All audit days, newest first."""
    return reports.audit_report(daily_audit(spark, root))


def urgent_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Facility-days with a breach percentage above 10, highest first."""
    return reports.urgent_facilities(daily_facility_compliance(spark, root))


def daily_monitoring_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How completely each facility's devices reported, for every day that the topic covers."""
    days = telemetry.messages(spark, root).agg(*[utc_date(f("timestamp")) for f in (F.min, F.max)]).first()
    return reports.monitoring_coverage(telemetry.processed_readings(spark, root), telemetry.lookup(spark, root), *days)


def latest_device_state(spark: SparkSession, root: str) -> DataFrame:
    """Each device's newest processed reading, as a whole row."""
    return _newest_processed(telemetry.deduplicate_events(spark, root), telemetry.lookup(spark, root))


def _newest_processed(deduplicated: DataFrame, lookup: DataFrame) -> DataFrame:
    """The registry has one row per device, so only each device's newest reading needs to be joined with it.
    Joining all readings would gather those of a busy device in one task."""
    processed = ingest.processed_events(state.latest_device_state(deduplicated), lookup)
    return processed.select("device_id", *[c for c in processed.columns if c != "device_id"])


def active_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose latest reading is a breach, ordered by score then device."""
    readings = ingest.deduplicate_events(telemetry.valid_messages(spark, root).select("event_id", "device_id", "temperature_c", *state.RECENCY))
    return state.active_breaches(_newest_processed(readings, telemetry.lookup(spark, root))).orderBy("score", "device_id")


def device_status_documents(spark: SparkSession, root: str) -> DataFrame:
    """Key and JSON document of each device's latest state."""
    return state.status_documents(latest_device_state(spark, root))


def device_state_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Key-value commands that store the latest device states."""
    return state.state_mutations(latest_device_state(spark, root))


def device_state_ttl(spark: SparkSession, root: str, as_of: str = STATE_AS_OF) -> DataFrame:
    """Device state as it stands at ``as_of`` with a one-hour expiry."""
    readings = ingest.deduplicate_events(telemetry.valid_messages(spark, root).select("event_id", "device_id", "temperature_c", *state.RECENCY))
    present = ingest.classify_breach(state.live_at(readings, as_of).join(telemetry.lookup(spark, root), "device_id"))
    return state.with_membership(present)


def breach_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Temperature excursions per device: start, recovery, duration and extremes."""
    readings = telemetry.processed_readings(spark, root).select(
        "device_id", "facility_id", "facility_name", "temperature_c", "breach_status", *state.RECENCY)
    return reports.breach_episodes(cut_lineage(readings))     # its several passes would each parse all messages
