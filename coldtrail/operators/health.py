"""Per-micro-batch health of the stream job: counts, latency, event-time lag, offsets, lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.functions.numeric import ratio_or_zero, round_half_even
from coldtrail.functions.sequences import running
from coldtrail.functions.timeparse import epoch_bucket, parse_wire_timestamp, seconds_between
from coldtrail.operators import ingest
from coldtrail.operators.state import latest_device_state

BATCH_SECONDS = 30
# Percentile accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000
WATERMARK_DELAY_SECONDS = 600


def with_batch(df: DataFrame, ts: str = "kafka_ingest_ts", seconds: int = BATCH_SECONDS) -> DataFrame:
    """Micro-batch id of each row: its ingest time's epoch-aligned ``seconds`` slot."""
    return df.withColumn("batch_id", epoch_bucket(F.col(ts), seconds))


def batch_end(seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_micros((F.col("batch_id") + 1) * F.lit(seconds * 1_000_000))


def batch_counts(classified: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per batch: input, valid, invalid, deduplicated, processed and breach counts.

    ``valid`` is counted before deduplication and includes unknown devices;
    ``deduplicated`` is the number of valid copies removed (counted in the removed
    copy's batch); ``invalid`` is rule failures plus kept unknown-device readings.
    ``input = processed + invalid + deduplicated`` holds in every batch.

    Every count is an aggregate per batch; nothing is joined back row by row.
    """
    c = with_batch(classified)
    per_message = c.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("invalid_reason").isNull()).alias("valid_count"),
        F.count_if(F.col("invalid_reason").isNotNull()).alias("rule_failures"))
    kept = ingest.deduplicate_events(ingest.split_valid(classified)[0])
    known = lookup.select("device_id", "min_temp_c", "max_temp_c", F.lit(True).alias("_known"))
    labelled = ingest.classify_breach(
        with_batch(kept).join(known, "device_id", "left")
        .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))))
    per_kept = labelled.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~F.col("_known")).alias("unknown"),
        F.count_if(F.col("_known")).alias("processed_count"),
        F.count_if(F.col("_known") & (F.col("breach_status") == "breach")).alias("breach_count"))
    zero = F.lit(0).cast("long")
    return (per_message.join(per_kept, "batch_id", "left")
            .select("batch_id", "input_count", "valid_count",
                    (F.col("rule_failures") + F.coalesce("unknown", zero)).alias("invalid_count"),
                    (F.col("valid_count") - F.coalesce("kept", zero)).alias("deduplicated_count"),
                    F.coalesce("processed_count", zero).alias("processed_count"),
                    F.coalesce("breach_count", zero).alias("breach_count")))


def _latency(sent_at: Column) -> Column:
    return seconds_between(batch_end(), parse_wire_timestamp(sent_at))


def event_latency(processed: DataFrame) -> DataFrame:
    """Per batch: processed count, mean and p95 of send-to-batch-end latency (2 places).

    Readings without a parseable send time are ignored; a batch with none timed has nulls.
    """
    d = with_batch(processed).withColumn("_lat", _latency(F.col("replay_sent_at")))
    return d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("processed_count"),
        round_half_even(F.avg("_lat"), 2).alias("avg_latency_seconds"),
        round_half_even(F.percentile_approx("_lat", 0.95, PERCENTILE_ACCURACY), 2).alias("p95_latency_seconds"))


def state_latency(processed: DataFrame) -> DataFrame:
    """Per batch: device states written (each device's latest reading in the batch) and
    the latency mean, p95 and p99 over those states."""
    return latency_of_states(latest_device_state(with_batch(processed), keys=("batch_id",)))


def latency_of_states(latest: DataFrame) -> DataFrame:
    """:func:`state_latency` from each device's latest reading in each batch."""
    d = latest.withColumn("_lat", _latency(F.col("replay_sent_at")))
    p95 = round_half_even(F.percentile_approx("_lat", 0.95, PERCENTILE_ACCURACY), 2)
    return d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("states_written"),
        round_half_even(F.avg("_lat"), 2).alias("avg_latency_seconds"),
        p95.alias("p95_latency_seconds"),
        round_half_even(F.percentile_approx("_lat", 0.99, PERCENTILE_ACCURACY), 2).alias("p99_latency_seconds"),
        p95.alias("ingest_to_state_p95_seconds"))


def lag_columns(end: Column, watermark_delay_seconds: int = WATERMARK_DELAY_SECONDS) -> list[Column]:
    """Aggregates over a batch that ended at ``end``: p95 of the end minus event time, and the
    watermark delay (the end minus the newest event time, plus the configured delay)."""
    return [F.percentile_approx(seconds_between(end, F.col("event_ts")), 0.95, PERCENTILE_ACCURACY)
            .alias("event_time_lag_p95_seconds"),
            (seconds_between(end, F.max("event_ts")) + F.lit(float(watermark_delay_seconds)))
            .alias("watermark_delay_seconds")]


def event_time_lag(processed: DataFrame, watermark_delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per batch: how far its end is behind event time (see :func:`lag_columns`)."""
    return with_batch(processed).groupBy("batch_id").agg(*lag_columns(batch_end(), watermark_delay_seconds))


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: highest offset, distinct offsets and latest ingest time,
    rejected messages included."""
    return (messages.select("partition", "offset", "timestamp")
            .dropDuplicates(["partition", "offset"])
            .groupBy("partition")
            .agg(F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
                 F.max("timestamp").alias("last_ingest_ts")))


def consumer_lag(messages: DataFrame, end_offsets: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per end-offset poll and partition: the highest offset consumed by the poll time and
    the records still to consume, ``max(0, end - (consumed + 1))`` (0 when nothing was
    consumed).

    An as-of join done in time buckets: hourly maxima carry over whole earlier hours,
    and a window inside each (partition, hour) handles the poll's own hour.  Work is
    spread by partition and hour, so a busy partition is never one task.
    """
    polls = end_offsets.select("polled_at", "partition", "end_offset").dropDuplicates(["polled_at", "partition"])
    msgs = messages.select("partition", "offset", F.col("timestamp").alias("t"))
    m = msgs.withColumn("_hour", epoch_bucket(F.col("t"), bucket_seconds))
    p = polls.withColumn("_hour", epoch_bucket(F.col("polled_at"), bucket_seconds))

    hourly = m.groupBy("partition", "_hour").agg(F.max("offset").alias("_hour_max"))
    earlier = Window.partitionBy("partition").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    # Highest offset in hours strictly before each poll's hour.
    hours = (hourly.select("partition", "_hour").unionByName(p.select("partition", "_hour")).distinct()
             .join(hourly, ["partition", "_hour"], "left")
             .withColumn("_before", F.max("_hour_max").over(earlier))
             .select("partition", "_hour", "_before"))

    # Inside the poll's hour: messages sort before polls at the same instant (<=).
    merged = (m.select("partition", "_hour", "t", F.lit(0).alias("_is_poll"), "offset",
                       F.lit(None).cast("timestamp").alias("polled_at"),
                       F.lit(None).cast("long").alias("end_offset"))
              .unionByName(p.select("partition", "_hour", F.col("polled_at").alias("t"),
                                    F.lit(1).alias("_is_poll"), F.lit(None).cast("long").alias("offset"),
                                    "polled_at", "end_offset")))
    upto = (Window.partitionBy("partition", "_hour").orderBy("t", "_is_poll")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (merged.withColumn("_within", F.max("offset").over(upto))
              .filter(F.col("_is_poll") == 1))
    consumed = F.greatest(F.col("_before"), F.col("_within"))
    return (within.join(hours, ["partition", "_hour"], "left")
            .select("polled_at", "partition", "end_offset", consumed.alias("consumed_offset"))
            .withColumn("lag", F.when(F.col("consumed_offset").isNull(), F.lit(0).cast("long"))
                        .otherwise(F.greatest(F.lit(0).cast("long"),
                                              F.col("end_offset") - (F.col("consumed_offset") + 1)))))


def batch_throughput(batches: DataFrame) -> DataFrame:
    """Per recorded batch: duration, device states written per second and processed
    events per second (0 when the numerator or the duration is 0)."""
    d = F.col("duration_seconds")
    return batches.select(
        "run_id", "role", "process_started_at", "batch_id", "duration_seconds",
        ratio_or_zero(F.col("states_written"), d).alias("states_per_second"),
        ratio_or_zero(F.col("processed_count"), d).alias("events_per_second"))


def _hour_chunk(ts: str) -> Column:
    return epoch_bucket(F.col(ts), 3600)


def running_counters(batches: DataFrame) -> DataFrame:
    """Running totals per (run, role) in trigger order.  Processed events carry across
    restarts; invalid, deduplicated and breach totals restart with each new process.
    ``restarts`` counts processes seen so far (the first start counts 1)."""
    order = ["trigger_at", "process_started_at", "batch_id"]
    b = batches.select("run_id", "role", "process_started_at", "batch_id", "trigger_at",
                       "processed_count", "invalid_count", "deduplicated_count", "breach_count")
    first_of_process = (b.groupBy("run_id", "role", "process_started_at")
                        .agg(F.min(F.struct(*order)).alias("_first")))
    b = (b.join(first_of_process, ["run_id", "role", "process_started_at"], "left")
         .withColumn("_starts", (F.struct(*order) == F.col("_first")).cast("long")))
    b = running(b, ["run_id", "role"], order, _hour_chunk("trigger_at"),
                sums={"processed_total": F.col("processed_count"), "restarts": F.col("_starts")})
    b = running(b, ["run_id", "role", "process_started_at"], ["trigger_at", "batch_id"],
                _hour_chunk("trigger_at"),
                sums={"invalid_total": F.col("invalid_count"),
                      "deduplicated_total": F.col("deduplicated_count"),
                      "breach_total": F.col("breach_count")})
    return b.select("run_id", "role", "process_started_at", "batch_id", "trigger_at",
                    "processed_total", "invalid_total", "deduplicated_total", "breach_total", "restarts")


def latest_gauges(batches: DataFrame) -> DataFrame:
    """Per batch, the gauges a metrics endpoint shows after it: latencies keep their last
    non-null value within the process (0 before any), lag and watermark delay are the
    batch's own (0 when null)."""
    lat = ["avg_latency_seconds", "p95_latency_seconds", "p99_latency_seconds"]
    b = running(batches, ["run_id", "role", "process_started_at"], ["trigger_at", "batch_id"],
                _hour_chunk("trigger_at"), lasts={"_last_" + c: F.col(c) for c in lat})
    zero = F.lit(0.0)
    return b.select("run_id", "role", "process_started_at", "batch_id", "trigger_at",
                    *[F.coalesce(F.col("_last_" + c), zero).alias(c) for c in lat],
                    F.coalesce("event_time_lag_p95_seconds", zero).alias("event_time_lag_p95_seconds"),
                    F.coalesce("watermark_delay_seconds", zero).alias("watermark_delay_seconds"),
                    "duration_seconds")
