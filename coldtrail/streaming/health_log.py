"""A health record for every 30 seconds of the topic, written while the stream runs.

A record covers a slot of ingest time, not a micro-batch, so it does not depend on how the stream is
triggered.  Each micro-batch adds its messages' counts and its new readings, by the hour of their slots; the record
of a slot is computed from all readings found in it so far.  So a slot that several micro-batches touch comes out
as if one had read it, and only the hours that a micro-batch touches are read again.
Each micro-batch writes the records of the slots it touched; :func:`read_health_log` shows
the newest version of each.  A micro-batch that is run again after a stop replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.operators import health, ingest
from coldtrail.session import adaptive_batch
from coldtrail.sinks.archive import OVERWRITE_PARTITIONS
from coldtrail.sources.messages import read_messages
from coldtrail.streaming.live_state import first_copies

COUNTS = ["kept_count", "unknown_count", "processed_count", "breach_count", "states_written"]
STATE = ["device_id", "kafka_ingest_ts", "event_ts", "offset", "partition", "replay_sent_at"]
RECORD = ["run_id", "role", "process_started_at", "trigger_at", "batch_id", "valid_count", "invalid_count",
          "deduplicated_count", "breach_count", "processed_count", "avg_latency_seconds", "p95_latency_seconds",
          "p99_latency_seconds", "duration_seconds", "states_written", "event_time_lag_p95_seconds", "watermark_delay_seconds"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def outcomes(messages: DataFrame) -> DataFrame:
    """A stream with the ingest time and topic record of each message, and another, narrow row for each reject and
    each valid message whose event id is new.

    Only the second kind is parsed; the removed copies are what the first kind has more.
    """
    classified = ingest.classify_messages(messages, distinct=False)
    valid = F.col("invalid_reason").isNull()
    # Rejects pass the removal of copies under their topic record's own name, so that the messages are parsed once.
    name = F.when(valid, F.concat(F.lit("event "), "event_id")).otherwise(F.concat_ws(" ", F.lit("record"), "partition", "offset"))
    new = first_copies(classified.select(*STATE, "temperature_c", valid.alias("valid"), name.alias("event_id"))).drop("event_id")
    read = messages.select("partition", "offset", F.col("timestamp").alias("kafka_ingest_ts"))
    return read.withColumn("kept", F.lit(False)).unionByName(new.withColumn("kept", F.lit(True)), allowMissingColumns=True)


class HealthLog:
    """The ``foreachBatch`` handler that writes the log of one run below ``root``."""

    def __init__(self, spark: SparkSession, lookup: DataFrame, root: str, run_id: str | None = None):
        self.spark, self.root = spark, root
        self.lookup = lookup.select("device_id", "min_temp_c", "max_temp_c", F.lit(True).alias("known"))
        self.run_id = run_id or os.path.basename(root.rstrip("/"))
        self.process_started_at = _now()

    def _write(self, rows: DataFrame, name: str, batch: int) -> None:
        hour = F.floor(F.col("batch_id") * health.BATCH_SECONDS / 3600)
        (rows.withColumn("hour", hour).withColumn("written_by", F.lit(batch)).repartition("hour").write.mode("overwrite")
         .options(**OVERWRITE_PARTITIONS).partitionBy("hour", "written_by").parquet(os.path.join(self.root, name)))

    def _read(self, name: str, batch: int, slots: DataFrame, hours: list[int]) -> DataFrame:
        """What this and earlier micro-batches found in ``slots``, all of which lie in ``hours``."""
        return (self.spark.read.parquet(os.path.join(self.root, name))
                .where(F.col("hour").isin(hours) & (F.col("written_by") <= batch)).join(slots, "batch_id", "left_semi"))

    def __call__(self, batch: DataFrame, number: int) -> None:
        with adaptive_batch(batch):
            self._record(batch, number)

    def _record(self, batch: DataFrame, number: int) -> None:
        trigger_at, rows = _now(), health.with_batch(batch).persist(StorageLevel.DISK_ONLY)
        found = _slot_counts(rows).persist()
        hours = [r[0] for r in found.select(F.floor(F.col("batch_id") * health.BATCH_SECONDS / 3600)).distinct().collect()]
        if hours:
            self._write(found, "slots", number)
            self._write(_new_readings(rows, self.lookup), "readings", number)
            slots = found.select("batch_id")
            records = merge_slots(self._read("slots", number, slots, hours), self._read("readings", number, slots, hours))
            described = {"run_id": self.run_id, "role": "stream", "process_started_at": self.process_started_at,
                         "trigger_at": trigger_at, "duration_seconds": (_now() - trigger_at).total_seconds()}
            self._write(records.withColumns({k: F.lit(v) for k, v in described.items()}).select(RECORD), "records", number)
        found.unpersist()
        rows.unpersist()


def _slot_counts(rows: DataFrame) -> DataFrame:
    """Messages and rejects in each slot of a micro-batch; a record landed twice counts once."""
    messages = rows.where("not kept").dropDuplicates(["partition", "offset"]).groupBy("batch_id").agg(F.count("*").alias("input_count"))
    rejects = rows.where("kept and not valid").groupBy("batch_id").agg(F.count("*").alias("rule_failures"))
    return messages.join(rejects, "batch_id", "left").fillna(0, ["rule_failures"])


def _new_readings(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """The valid readings of a micro-batch without copies of events, with what the lookup tells of their device."""
    readings = ingest.classify_breach(rows.where("kept and valid").join(lookup, "device_id", "left"))
    return readings.select("batch_id", *STATE, F.col("known").isNotNull().alias("known"), "breach_status")


def merge_slots(counts: DataFrame, readings: DataFrame) -> DataFrame:
    """The health figures of each slot, from what several micro-batches found in it."""
    read = counts.groupBy("batch_id").agg(F.sum("input_count").alias("input_count"), F.sum("rule_failures").alias("rule_failures"))
    kept = readings.groupBy("batch_id").agg(
        F.count("*").alias("kept_count"), F.count_if(~F.col("known")).alias("unknown_count"), F.count_if("known").alias("processed_count"),
        F.count_if(F.col("known") & (F.col("breach_status") == "breach")).alias("breach_count"))
    processed = readings.where("known").drop("batch_id")
    figures = (read.join(kept, "batch_id", "left").join(health.event_time_lag(processed), "batch_id", "left")
               .join(health.state_latency(processed), "batch_id", "left").fillna(0, COUNTS))
    valid = F.col("input_count") - F.col("rule_failures")
    return figures.withColumns({"valid_count": valid, "invalid_count": F.col("rule_failures") + F.col("unknown_count"),
                                "deduplicated_count": valid - F.col("kept_count")})


def start_health_log(spark: SparkSession, source: str, lookup: DataFrame, root: str, *, fmt: str = "parquet",
                     max_per_trigger: int | None = None, processing_time: str | None = None,
                     options: dict[str, str] | None = None, run_id: str | None = None):
    """Start the query that writes the health log below ``root``; returns it.

    Without ``processing_time`` the query ends once it has read all messages there are.
    """
    messages = read_messages(spark, source, fmt=fmt, streaming=True, max_per_trigger=max_per_trigger, options=options)
    writer = (outcomes(messages).writeStream.foreachBatch(HealthLog(spark, lookup, root, run_id))
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_health_log(spark: SparkSession, root: str) -> DataFrame:
    """One record for each slot with messages: ``batch_id`` is the slot's number since 1970."""
    rows = spark.read.parquet(os.path.join(root, "records"))
    return (rows.groupBy("batch_id").agg(F.max_by(F.struct([c for c in RECORD if c != "batch_id"]), "written_by").alias("_row"))
            .select("batch_id", "_row.*").select(RECORD))
