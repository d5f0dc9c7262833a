"""Watermarked stream operators: bounded-state deduplication, a late-data policy and
breach windows emitted once their watermark has passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.operators import ingest, reports

DEDUP_DELAY = "10 minutes"


def stream_deduplicate(valid: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Drop repeated event ids across micro-batches while they are within ``delay`` of
    the event-time watermark.  State is evicted behind the watermark, so it stays
    bounded; an id repeated after its state expired passes again."""
    return valid.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["event_id"])


def stream_late_data(valid: DataFrame, delay: str, policy: str = "drop") -> DataFrame:
    """``drop``: discard readings behind the event-time watermark (Spark counts them in
    ``numRowsDroppedByWatermark``).  ``keep``: accept any lateness.

    Dropping uses deduplication on the message key ``(partition, offset)``, so a record that
    was landed twice passes once; :func:`late_rows` counts the late readings alone.
    """
    if policy == "keep":
        return valid
    if policy != "drop":
        raise ValueError(f"unknown late-data policy {policy!r}")
    return (valid.withWatermark("event_ts", delay)
            .dropDuplicatesWithinWatermark(["partition", "offset"]))


def late_rows(query) -> int:
    """Readings that a query dropped behind its watermark, over the batches whose progress
    Spark still holds (``spark.sql.streaming.numRecentProgressUpdates``)."""
    return sum(operator["numRowsDroppedByWatermark"] for progress in query.recentProgress
               for operator in progress["stateOperators"])


def stream_breach_windows(processed: DataFrame, delay: str | None,
                          duration: str = reports.WINDOW_DURATION) -> DataFrame:
    """Facility breach windows in append mode: each window is emitted once, when the
    watermark passes its end, and readings behind the watermark are left out.

    ``delay=None`` keeps the event-time watermark already defined upstream (for example
    by :func:`stream_deduplicate`).
    """
    timed = processed if delay is None else processed.withWatermark("event_ts", delay)
    return (timed
            .groupBy(F.window("event_ts", duration).alias("window"), *reports.FACILITY)
            .agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if(F.col("breach_status") == "breach").alias("breach_records"))
            .withColumn("breach_rate", F.col("breach_records") / F.col("total_records")))


def skew_guard(valid: DataFrame, max_skew_seconds: float = 300.0) -> DataFrame:
    """Keep readings dated at most ``max_skew_seconds`` after their ingest time, so a
    device with a wrong clock cannot push the watermark ahead and make good readings
    late (see :func:`coldtrail.operators.ingest.clock_skew`)."""
    ahead = F.unix_micros("event_ts") - F.unix_micros("kafka_ingest_ts")
    return valid.filter(ahead <= F.lit(int(max_skew_seconds * 1_000_000)))


def enrich_stream(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stream-static join with the lookup, breach status and event fields."""
    return ingest.processed_events(valid, lookup)
