"""Exact removal of repeated events from the stream, with a log of every copy removed.

Each micro-batch is compared with the archive of kept readings (:mod:`coldtrail.sinks.kept_readings`), so
copies are found however old the first one is, and the stream itself keeps no state that grows with
its age.  The log tells which message was kept instead, how much later the copy came, and whether it
reported something else: a device that resends an event with another reading is faulty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.functions.timeparse import seconds_between
from coldtrail.operators import ingest
from coldtrail.session import adaptive_batch
from coldtrail.sinks import archive
from coldtrail.sinks.kept_readings import keep_new_readings
from coldtrail.sources.archives import read_processed
from coldtrail.sources.messages import read_messages

COPIES = schemas.struct(("partition", schemas.I), ("offset", schemas.L), ("event_id", schemas.S), ("kafka_ingest_ts", schemas.TS),
                        ("first_partition", schemas.I), ("first_offset", schemas.L), ("age_seconds", schemas.D),
                        ("reading_changed", schemas.B))
READING = ("device_id", "event_ts", "temperature_c", "door_open", "battery_pct")


def removed_copies(valid: DataFrame, kept: DataFrame) -> DataFrame:
    """The messages of ``valid`` that are not in ``kept``, each with the kept message of its event."""
    first = kept.select("event_id", F.struct("partition", "offset", "kafka_ingest_ts", *READING).alias("first"))
    same_message = (F.col("partition") == F.col("first.partition")) & (F.col("offset") == F.col("first.offset"))
    same_reading = F.lit(True)
    for c in READING:
        same_reading &= F.col(c).eqNullSafe(F.col(f"first.{c}"))
    return valid.join(first, "event_id").where(~same_message).select(
        "partition", "offset", "event_id", "kafka_ingest_ts", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        seconds_between(F.col("kafka_ingest_ts"), F.col("first.kafka_ingest_ts")).alias("age_seconds"),
        (~same_reading).alias("reading_changed"))


def start_exact_dedup(spark: SparkSession, source: str, root: str, *, fmt: str = "parquet", max_per_trigger: int | None = None,
                      processing_time: str | None = None, options: dict[str, str] | None = None):
    """Start the query that keeps one reading per event; returns it.

    Below ``root``, ``kept`` holds the kept readings and ``copies`` the log of removed copies.  Messages must
    come in order of arrival.  Without ``processing_time`` the query ends once it has read all messages there are.
    """
    def write(messages: DataFrame, batch_id: int) -> None:
        with adaptive_batch(messages):
            valid = ingest.split_valid(ingest.classify_messages(messages))[0].drop("raw_payload").persist()
            new, known = keep_new_readings(valid, os.path.join(root, "kept"), batch_id)
            archive.write_batch_rows(removed_copies(valid, new.unionByName(known)), os.path.join(root, "copies"), batch_id, "parquet")
            known.unpersist()
            valid.unpersist()

    messages = read_messages(spark, source, fmt=fmt, streaming=True, max_per_trigger=max_per_trigger, options=options)
    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_copies(spark: SparkSession, root: str) -> DataFrame:
    """The log of removed copies; a message that was delivered twice counts once."""
    return read_processed(spark, os.path.join(root, "copies"), COPIES).dropDuplicates(["partition", "offset"])
