"""Live device state that expires by itself.

Every device's state is kept in the query's state store with a timer.  A device that stays silent
for the time to live leaves the live state and the active-breach set when its timer runs out, also
if no other message of it ever comes.  What the store keeps then is its newest reading, so that an
older, late one cannot take its place when the device returns.

Time is the ingest time of messages, rejected ones included.  The readings of a micro-batch are
applied one by one in order of arrival, so the result does not depend on where batches begin.

The query writes a log of changes, a row for each of:

* ``updated``: the device's state after a batch that held readings of it;
* ``expired``: the state that expired at ``at``;
* ``returned``: the first reading, at ``at``, after the expiry at ``expired_at``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coldtrail.operators import ingest, state
from coldtrail.sinks import archive
from coldtrail.sinks.state_store import write_device_state
from coldtrail.sources.messages import read_messages

PARTITION_LAG = "10 minutes"

# Newest reading first, as in ``state.RECENCY``; times are microseconds since 1970.
RECENCY = ("event_us", "arrived_us", "offset", "partition")
READING = (*RECENCY, "event_id", "breach_status")
STATE = ("event_us long, arrived_us long, offset long, partition int, event_id string, breach_status string, "
         "updated_us long, live boolean, expired_us long")
CHANGE = ("device_id string, change string, at_us long, expired_us long, event_id string, event_us long, "
          "breach_status string")


def first_copies(valid: DataFrame) -> DataFrame:
    """Readings whose event id was never seen before in the stream: of several copies in one
    micro-batch, the one that arrived first."""
    order = [(c, "ascending") for c in ("event_id", *ingest.ARRIVAL_ORDER)]

    def first(batches):
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is not None and len(table):
            table = table.sort_by(order).combine_chunks()
            ids = table["event_id"].combine_chunks()
            new = pa.concat_arrays([pa.array([True]), pc.not_equal(ids[1:], ids[:-1])])
            yield from table.filter(new).to_batches()

    # Copies of an event meet in one task; the stateful step then drops those of earlier batches.
    return valid.repartition("event_id").mapInArrow(first, valid.schema).dropDuplicates(["event_id"])


def _state_changes(ttl_us: int):
    def apply(key, readings, store: GroupState):
        device, changes = key[0], []
        kept = dict(zip((f.split()[0] for f in STATE.split(", ")), store.get)) if store.exists else None

        def log(change, at, expired=None):
            changes.append((device, change, at, expired, kept["event_id"], kept["event_us"], kept["breach_status"]))

        def expire_by(now):
            if kept and kept["live"] and now >= kept["updated_us"] + ttl_us:
                kept.update(live=False, expired_us=kept["updated_us"] + ttl_us)
                log("expired", kept["expired_us"])

        if store.hasTimedOut:
            expire_by(kept["updated_us"] + ttl_us)
        else:
            rows = pd.concat(list(readings)).sort_values(["arrived_us", "partition", "offset"])
            for reading in rows[list(READING)].to_dict("records"):
                now = reading["arrived_us"]
                expire_by(now)
                returned = kept is not None and not kept["live"]
                expired = kept["expired_us"] if returned else None
                if kept is None:
                    kept = {**reading, "updated_us": now, "live": True, "expired_us": None}
                elif tuple(reading[c] for c in RECENCY) > tuple(kept[c] for c in RECENCY):
                    kept.update(reading)
                kept.update(updated_us=now if returned else max(now, kept["updated_us"]), live=True)
                if returned:
                    log("returned", now, expired)
            log("updated", kept["updated_us"])
        store.update(tuple(kept.values()))
        if kept["live"]:
            due = (kept["updated_us"] + ttl_us) // 1000
            store.setTimeoutTimestamp(max(due, store.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(changes, columns=[f.split()[0] for f in CHANGE.split(", ")]).astype(
            {"at_us": "Int64", "expired_us": "Int64", "event_us": "Int64"})

    return apply


def state_changes(messages: DataFrame, lookup: DataFrame, ttl_seconds: int = state.STATE_TTL_SECONDS,
                  delay: str = PARTITION_LAG) -> DataFrame:
    """The stream of state changes (see the module's text) of a stream of topic messages.

    Timers run by the newest message of all devices, less ``delay``: how far topic partitions may lag
    behind each other.  Readings that arrive later than that are left out of the state.
    """
    # The watermark is set before invalid messages go: they, too, show that time has passed.
    timed = messages.withWatermark("timestamp", delay)
    valid = ingest.split_valid(ingest.classify_messages(timed, distinct=False))[0]
    readings = first_copies(valid.select("event_id", "device_id", "partition", "offset", "kafka_ingest_ts", "event_ts",
                                         "temperature_c"))
    known = ingest.classify_breach(readings.join(lookup.select("device_id", "min_temp_c", "max_temp_c"), "device_id"))
    rows = known.select("device_id", "event_id", "breach_status", "partition", "offset", "kafka_ingest_ts",
                        F.unix_micros("event_ts").alias("event_us"), F.unix_micros("kafka_ingest_ts").alias("arrived_us"))
    changes = rows.groupBy("device_id").applyInPandasWithState(
        _state_changes(ttl_seconds * 1_000_000), CHANGE, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return changes.select("device_id", "change", F.timestamp_micros("at_us").alias("at"),
                          F.timestamp_micros("expired_us").alias("expired_at"), "event_id",
                          F.timestamp_micros("event_us").alias("event_ts"), "breach_status")


def breach_set_commands(changes: DataFrame) -> DataFrame:
    """Key-value commands that bring the active-breach set up to date with a batch of changes."""
    last = (changes.where("change <> 'returned'").groupBy("device_id")
            .agg(F.max_by(F.struct("change", "event_ts", "breach_status"), F.struct(F.col("change") == "updated", "at")).alias("last"))
            .select("device_id", "last.*"))
    return state.breach_membership(last, (F.col("change") == "updated") & (F.col("breach_status") == "breach"))


def start_live_state(spark: SparkSession, source: str, lookup: DataFrame, root: str, *,
                     ttl_seconds: int = state.STATE_TTL_SECONDS, delay: str = PARTITION_LAG, fmt: str = "parquet",
                     max_per_trigger: int | None = None, processing_time: str | None = None,
                     options: dict[str, str] | None = None, kv_client_factory: Callable[[], object] | None = None):
    """Start the query that keeps device state; returns it.

    Below ``root``, ``changes`` holds the log of changes and ``commands`` the key-value commands for
    the active-breach set, both by ``batch_id``; a batch that is run again replaces its rows.
    ``kv_client_factory`` applies the commands from the executors.  Without
    ``processing_time`` the query ends once it has read all messages there are.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.persist()
        archive.write_batch_rows(changes, os.path.join(root, "changes"), batch_id, "parquet")
        commands = breach_set_commands(changes)
        archive.write_batch_rows(commands, os.path.join(root, "commands"), batch_id, "parquet")
        if kv_client_factory is not None:
            write_device_state(commands, kv_client_factory)
        changes.unpersist()

    messages = read_messages(spark, source, fmt=fmt, streaming=True, max_per_trigger=max_per_trigger, options=options)
    writer = (state_changes(messages, lookup, ttl_seconds, delay).writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def _last_updates(changes: DataFrame) -> DataFrame:
    """Each device's state after its last batch."""
    row = F.struct("event_id", "event_ts", "breach_status", F.col("at").alias("last_update"))
    return (changes.where("change = 'updated'").groupBy("device_id")
            .agg(F.max_by(row, F.struct("at", "batch_id")).alias("_row")).select("device_id", "_row.*"))


def live_devices(changes: DataFrame, now, ttl_seconds: int = state.STATE_TTL_SECONDS) -> DataFrame:
    """The devices that are alive at ``now``, a time since the log's last message, with their state."""
    alive = F.unix_micros("last_update") > F.unix_micros(F.lit(now).cast("timestamp")) - ttl_seconds * 1_000_000
    return _last_updates(changes).where(alive).withColumn("in_breach", F.col("breach_status") == "breach")


def expiries(changes: DataFrame, now, ttl_seconds: int = state.STATE_TTL_SECONDS) -> DataFrame:
    """Each expiry up to ``now``: when, the state that expired, and when the device returned (null if it has not).

    A device whose timer is due but has not run yet, because the stream ends or the
    watermark lags, counts as expired.
    """
    columns = ["device_id", "expired_at", "event_id", "event_ts", "breach_status"]
    ended = F.timestamp_micros(F.unix_micros("last_update") + ttl_seconds * 1_000_000)
    due = _last_updates(changes).withColumn("expired_at", ended).where(F.col("expired_at") <= F.lit(now).cast("timestamp"))
    expired = changes.where("change = 'expired'").withColumn("expired_at", F.col("at"))
    returned = changes.where("change = 'returned'").select("device_id", "expired_at", F.col("at").alias("returned_at"))
    return (expired.select(columns).unionByName(due.select(columns)).dropDuplicates(["device_id", "expired_at"])
            .join(returned, ["device_id", "expired_at"], "left"))
