"""Breach windows, daily compliance and audit summaries, and the report queries over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.numeric import pct_half_even
from coldtrail.functions.sequences import running, with_previous
from coldtrail.functions.timeparse import epoch_bucket, seconds_between, utc_date
from coldtrail.operators import ingest

WINDOW_DURATION = "5 minutes"
FACILITY = ("facility_id", "facility_name")


def _breach() -> Column:
    return F.col("breach_status") == "breach"


def breach_windows(processed: DataFrame, duration: str = WINDOW_DURATION,
                   keys: tuple[str, ...] = FACILITY) -> DataFrame:
    """Per tumbling event-time window and ``keys``: readings, breaching readings and the
    breach fraction.  Windows without breaches are kept."""
    return (processed.groupBy(F.window("event_ts", duration).alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if(_breach()).alias("breach_records"))
            .withColumn("breach_rate", F.col("breach_records") / F.col("total_records")))


def device_breach_windows(processed: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Device windows holding at least one breach, dated (as text) by the window start:
    the audit's window input."""
    return (processed.groupBy(F.window("event_ts", duration).alias("window"), "facility_id", "device_id")
            .agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if(_breach()).alias("breach_records"))
            .filter(F.col("breach_records") > 0)
            .select(F.date_format("window.start", "yyyy-MM-dd").alias("event_date"), "window",
                    "facility_id", "device_id", "total_records", "breach_records"))


def _compliance_measures() -> list[Column]:
    total = F.count(F.lit(1))
    breaches = F.count_if(_breach())
    return [
        total.alias("total_processed_events"),
        F.count_if(F.col("breach_status") == "safe").alias("safe_events"),
        breaches.alias("breach_events"),
        pct_half_even(breaches, total).alias("breach_rate_pct"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
    ]


def daily_facility_compliance(processed: DataFrame) -> DataFrame:
    """Per event date and facility: counts, breach percentage (half to even), temperature
    statistics and distinct devices.  Null keys form their own group."""
    return (processed.groupBy("event_date", *FACILITY)
            .agg(*_compliance_measures(), F.count_distinct("device_id").alias("unique_devices_seen")))


DEVICE_KEYS = ("event_date", "facility_id", "facility_name", "district", "state",
               "storage_type", "device_id")


def daily_device_compliance(processed: DataFrame) -> DataFrame:
    """Per event date and device (with facility, district, state, storage type): counts,
    breach percentage and temperature statistics."""
    return processed.groupBy(*DEVICE_KEYS).agg(*_compliance_measures())


def _date_text(c: str = "event_date") -> Column:
    """Audit dates are text; an undated row gets ''."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def invalid_reason_breakdown(rejects: DataFrame) -> DataFrame:
    """Per date: rejects in total and in the audit buckets (unknown device, corrupt
    payload, missing fields).  Other reasons count only in the total."""
    reason = F.col("invalid_reason")
    return (rejects.groupBy(_date_text().alias("event_date"))
            .agg(F.count(reason).alias("invalid_events_total"),
                 F.count_if(reason == "unknown_device").alias("invalid_unknown_device"),
                 F.count_if(reason.isin("corrupt_json", "corrupt_payload")).alias("invalid_corrupt_payload"),
                 F.count_if(reason.startswith("missing_")).alias("invalid_missing_fields")))


def breach_audit(device_windows: DataFrame) -> DataFrame:
    """Per date: breaching device-windows, facilities with breaches and devices that
    breached in more than one window."""
    d = device_windows.withColumn("event_date", _date_text())
    per_date = d.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("breach_window_count"),
        F.count_distinct("facility_id").alias("facilities_with_breaches"))
    repeated = (d.filter(F.col("device_id").isNotNull())
                .groupBy("event_date", "device_id").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("event_date").agg(F.count_if(F.col("_n") > 1).alias("devices_with_repeated_breaches")))
    return (per_date.join(repeated, "event_date", "left")
            .select("event_date", "breach_window_count", "facilities_with_breaches",
                    F.coalesce("devices_with_repeated_breaches", F.lit(0).cast("long"))
                    .alias("devices_with_repeated_breaches")))


AUDIT_COUNTS = ["invalid_events_total", "invalid_unknown_device", "invalid_corrupt_payload",
                "invalid_missing_fields", "breach_window_count", "facilities_with_breaches",
                "devices_with_repeated_breaches"]


def daily_audit(breakdown: DataFrame, audit: DataFrame) -> DataFrame:
    """Full outer join of reject counts and breach-window counts per date; a side without
    data counts 0."""
    joined = breakdown.join(audit, "event_date", "full")
    return joined.select("event_date", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                                         for c in AUDIT_COUNTS])


def audit_outcomes(outcomes: DataFrame, window_seconds: int = 300) -> DataFrame:
    """The same audit days as :func:`daily_audit`, straight from
    :func:`coldtrail.operators.ingest.message_outcomes`: rejects and breaches are counted together,
    so the messages are read once."""
    rejected = F.col("invalid_reason").isNotNull()
    dated = (outcomes.filter(rejected | _breach())
             .withColumn("_date", F.when(rejected, ingest.quarantine_event_date(outcomes)).otherwise(utc_date(F.col("event_ts"))))
             .select(_date_text("_date").alias("event_date"), "invalid_reason",
                     *[F.when(~rejected, F.col(c)).alias(c) for c in ("facility_id", "device_id")],
                     F.when(~rejected, epoch_bucket(F.col("event_ts"), window_seconds)).alias("_window")))
    windows = dated.groupBy("event_date", "invalid_reason", "facility_id", "device_id", "_window").agg(F.count("*").alias("_n"))
    devices = windows.groupBy("event_date", "invalid_reason", "facility_id", "device_id").agg(
        F.sum("_n").alias("_n"), F.count("_window").alias("_windows"))
    reason = F.col("invalid_reason")

    def rejects(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0).cast("long"))

    return devices.groupBy("event_date").agg(
        rejects(reason.isNotNull()).alias("invalid_events_total"),
        rejects(reason == "unknown_device").alias("invalid_unknown_device"),
        rejects(reason.isin("corrupt_json", "corrupt_payload")).alias("invalid_corrupt_payload"),
        rejects(reason.startswith("missing_")).alias("invalid_missing_fields"),
        F.sum("_windows").alias("breach_window_count"),
        F.count_distinct("facility_id").alias("facilities_with_breaches"),
        F.count_if(F.col("_windows") > 1).alias("devices_with_repeated_breaches"))


def facility_overview(facility_daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` facility-days with the highest breach percentage."""
    return (facility_daily.orderBy(F.desc("breach_rate_pct"), F.desc("total_processed_events"),
                                   F.desc("event_date"), "facility_id", "facility_name")
            .limit(k)
            .select("event_date", "facility_id", "facility_name", "total_processed_events",
                    "breach_events", "safe_events", "breach_rate_pct", "unique_devices_seen"))


def top_breaching_devices(device_daily: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` device-days with the most breaching readings."""
    return (device_daily.orderBy(F.desc("breach_events"), F.desc("breach_rate_pct"),
                                 F.desc("event_date"), "device_id", "facility_id")
            .limit(k)
            .select("device_id", "facility_name", "district", "state", "storage_type",
                    "breach_events", "total_processed_events", "breach_rate_pct",
                    F.round("avg_temperature_c", 2).alias("avg_temp_c"),
                    F.round("max_temperature_c", 2).alias("max_temp_c")))


def audit_report(audit_daily: DataFrame) -> DataFrame:
    """All audit days, newest first; the undated row comes last."""
    return audit_daily.orderBy(F.desc("event_date")).select("event_date", *AUDIT_COUNTS)


def urgent_facilities(facility_daily: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Facility-days with a breach percentage above ``threshold``, highest first."""
    return (facility_daily.filter(F.col("breach_rate_pct") > threshold)
            .orderBy(F.desc("breach_rate_pct"), F.desc("event_date"), "facility_id", "facility_name")
            .select("facility_id", "facility_name", "breach_rate_pct", "breach_events",
                    "total_processed_events", F.round("avg_temperature_c", 2).alias("avg_temp_c"),
                    F.round("max_temperature_c", 2).alias("max_temp_c"), "unique_devices_seen"))


def breach_episodes(processed: DataFrame) -> DataFrame:
    """Temperature excursions: per device, each maximal run of consecutive breaching
    readings in event-time order.

    An episode starts at its first breaching reading and ends at the first safe reading
    after it (``recovered_at``); an episode still in breach at the device's last reading
    is ``open``.  ``excursion_seconds`` runs from the start to the recovery, or to the
    last breaching reading of an open episode.  How long a vaccine sat outside its range
    decides whether the stock must be discarded, which the per-window rates do not show.

    The ordered walk uses chunked per-device windows, so a device with a large share of
    all readings is still spread over many tasks.
    """
    order = ["event_ts", "kafka_ingest_ts", "offset", "partition"]
    d = processed.select("device_id", "facility_id", "facility_name", "temperature_c", *order,
                         _breach().alias("_breach"))
    hour = F.floor(F.unix_micros("event_ts") / F.lit(3_600_000_000))
    d = with_previous(d, ["device_id"], order, ["_breach"], hour)
    starts = F.col("_breach") & ~F.coalesce(F.col("prev__breach"), F.lit(False))
    d = running(d, ["device_id"], order, hour, sums={"episode": starts.cast("long")})
    d = d.filter(F.col("episode") > 0)
    last_reading = processed.groupBy("device_id").agg(F.max("event_ts").alias("_last_ts"))
    episodes = d.groupBy("device_id", "episode").agg(
        F.first("facility_id", ignorenulls=True).alias("facility_id"),
        F.first("facility_name", ignorenulls=True).alias("facility_name"),
        F.min(F.when(F.col("_breach"), F.col("event_ts"))).alias("started_at"),
        F.max(F.when(F.col("_breach"), F.col("event_ts"))).alias("last_breach_at"),
        F.min(F.when(~F.col("_breach"), F.col("event_ts"))).alias("recovered_at"),
        F.count_if(F.col("_breach")).alias("breach_readings"),
        F.min(F.when(F.col("_breach"), F.col("temperature_c"))).alias("min_temperature_c"),
        F.max(F.when(F.col("_breach"), F.col("temperature_c"))).alias("max_temperature_c"))
    end = F.coalesce(F.col("recovered_at"), F.col("last_breach_at"))
    return (episodes.join(last_reading, "device_id", "left")
            .select("device_id", "facility_id", "facility_name", "episode", "started_at",
                    "last_breach_at", "recovered_at", "breach_readings", "min_temperature_c",
                    "max_temperature_c",
                    seconds_between(end, F.col("started_at")).alias("excursion_seconds"),
                    F.col("recovered_at").isNull().alias("open")))


def monitoring_coverage(processed: DataFrame, lookup: DataFrame, first_day, last_day) -> DataFrame:
    """Per day and facility: how completely its registered devices reported.

    A facility without readings has no breaches either; this tells silence from compliance.  A device covers
    an hour with at least one reading dated in it.  Every day from ``first_day`` to ``last_day`` has a row
    for each facility of ``lookup``; readings dated outside these days are left out.
    """
    hours = (processed.select("event_date", "facility_id", "device_id", epoch_bucket(F.col("event_ts"), 3600).alias("_hour"))
             .distinct().groupBy("event_date", "facility_id", "device_id").agg(F.count("*").alias("_hours"))
             .groupBy("event_date", "facility_id").agg(F.count("*").alias("_reporting"), F.sum("_hours").alias("covered_hours")))
    days = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    registered = (lookup.groupBy("facility_id").agg(F.count("*").alias("registered_devices"))
                  .select(days.alias("event_date"), "facility_id", "registered_devices"))
    zero = F.lit(0).cast("long")
    return (registered.join(hours, ["event_date", "facility_id"], "left")
            .select("event_date", "facility_id", "registered_devices",
                    (F.col("registered_devices") - F.coalesce("_reporting", zero)).alias("silent_devices"),
                    F.coalesce("covered_hours", zero).alias("covered_hours"))
            .withColumn("coverage_pct", pct_half_even(F.col("covered_hours"), F.col("registered_devices") * 24)))
