"""Evaluation-run analytics over log lines, metric snapshots and archive listings.

Inputs are tables holding many runs: log lines ``(run_id, role, kind, line_no, line)``
and object-store listings ``(path, size_bytes, modified_at)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.functions.numeric import round_half_even

# Stream batch summary line, found anywhere in a log line; the p99 part is optional.
BATCH_SUMMARY = (
    r"Batch (\d+) summary valid=(\d+) invalid=(\d+) deduplicated=(\d+) breach=(\d+) "
    r"processed=(\d+) avg_e2e_latency_s=(n/a|\d+(?:\.\d+)?) p95_e2e_latency_s=(n/a|\d+(?:\.\d+)?)"
    r"(?: p99_e2e_latency_s=(n/a|\d+(?:\.\d+)?))?"
)
# Producer log lines.
REPLAY_LOADED = r"Loaded (\d+) events"
REPLAY_COMPLETE = r"Replay complete: (\d+) events in (\d+(?:\.\d+)?)s  avg (\d+(?:\.\d+)?) eps"
# A metrics-text sample: a bare name, white space and a plain decimal number.
METRIC_SAMPLE = r"^([a-zA-Z_:][a-zA-Z0-9_:]*)\s+(-?\d+(?:\.\d+)?)$"

# Scraped metric name -> report column (the stream process's final metrics text).
SNAPSHOT_METRICS = {
    "stream_processed_events_total": "processed_events",
    "stream_invalid_events_total": "invalid_events",
    "stream_deduplicated_events_total": "deduplicated_events",
    "stream_breach_events_total": "breach_events",
    "stream_latest_batch_avg_latency_seconds": "avg_end_to_end_latency_seconds",
    "stream_latest_batch_p95_latency_seconds": "p95_end_to_end_latency_seconds",
    "stream_latest_batch_p99_latency_seconds": "p99_end_to_end_latency_seconds",
    "stream_latest_batch_event_time_lag_p95_seconds": "event_time_lag_p95_seconds",
    "stream_latest_batch_ingest_to_state_p95_seconds": "ingest_to_state_p95_seconds",
    "stream_hot_batch_duration_seconds": "hot_batch_duration_seconds",
    "stream_cold_batch_duration_seconds": "cold_batch_duration_seconds",
    "stream_observed_throughput_eps": "observed_throughput_eps",
    "stream_pod_restart_count": "pod_restart_count",
    "stream_queries_active": "queries_active",
    "stream_cumulative_processed_events": "cumulative_processed_events",
    "stream_watermark_delay_seconds": "watermark_delay_seconds",
    "stream_consumer_lag_records": "consumer_lag_records",
}
# Fields the hot process owns in a split run; the cold process owns the rest.
HOT_FIELDS = ["avg_end_to_end_latency_seconds", "p95_end_to_end_latency_seconds",
              "p99_end_to_end_latency_seconds", "ingest_to_state_p95_seconds",
              "hot_batch_duration_seconds", "observed_throughput_eps"]
COUNT_FIELDS = ["processed_events", "invalid_events", "deduplicated_events", "breach_events"]
LATENCY_FIELDS = ["avg_end_to_end_latency_seconds", "p95_end_to_end_latency_seconds",
                  "p99_end_to_end_latency_seconds"]
ARCHIVE_KINDS = {"processed": "processed_files", "quarantine": "quarantine_files",
                 "breach_windows": "window_files"}


def _latency(text: Column) -> Column:
    return F.when(text != "n/a", text.try_cast("double"))


def parse_batch_logs(lines: DataFrame) -> DataFrame:
    """One row per stream log line holding a batch summary, with its counts and latencies."""
    logs = lines.filter((F.col("kind") == "log") & (F.col("role") != "producer")
                        & F.col("line").rlike(BATCH_SUMMARY))

    def g(i: int) -> Column:
        return F.regexp_extract("line", BATCH_SUMMARY, i)

    counts = ["batch_id", "valid_count", "invalid_count", "deduplicated_count", "breach_count",
              "processed_count"]
    return logs.select(
        "run_id", "role", "line_no",
        *[g(i + 1).try_cast("long").alias(name) for i, name in enumerate(counts)],
        _latency(g(7)).alias("avg_latency_seconds"),
        _latency(g(8)).alias("p95_latency_seconds"),
        _latency(F.nullif(g(9), F.lit(""))).alias("p99_latency_seconds"))


def parse_producer_logs(lines: DataFrame) -> DataFrame:
    """Per run: input events, replay duration and send rate from the producer log.

    The first completion line wins over the first ``Loaded`` line; later repeats are
    ignored.
    """
    logs = lines.filter((F.col("role") == "producer") & (F.col("kind") == "log"))
    done = F.col("line").rlike(REPLAY_COMPLETE)
    loaded = F.col("line").rlike(REPLAY_LOADED)
    first_done = F.min_by(F.struct(
        F.regexp_extract("line", REPLAY_COMPLETE, 1).try_cast("long").alias("n"),
        F.regexp_extract("line", REPLAY_COMPLETE, 2).try_cast("double").alias("s"),
        F.regexp_extract("line", REPLAY_COMPLETE, 3).try_cast("double").alias("r")),
        F.when(done, F.col("line_no")))
    first_loaded = F.min_by(F.regexp_extract("line", REPLAY_LOADED, 1).try_cast("long"),
                            F.when(loaded, F.col("line_no")))
    return (logs.groupBy("run_id").agg(first_done.alias("_d"), first_loaded.alias("_l"))
            .select("run_id", F.coalesce(F.col("_d.n"), F.col("_l")).alias("input_events"),
                    F.col("_d.s").alias("duration_seconds"), F.col("_d.r").alias("throughput_eps")))


def parse_metric_snapshots(lines: DataFrame) -> DataFrame:
    """Per run and role: the stream metrics of the final metrics text.

    Per name the last sample (greatest line number) wins.  Event counts and lag are
    truncated to integers; other values are rounded to 2 places, half to even.
    """
    text = F.trim(F.col("line"), F.lit(" \t\r\n\f\x0b"))
    samples = (lines.filter(F.col("kind") == "metrics")
               .withColumn("_t", text)
               .filter(F.col("_t").rlike(METRIC_SAMPLE))
               .select("run_id", "role", "line_no",
                       F.regexp_extract("_t", METRIC_SAMPLE, 1).alias("name"),
                       F.regexp_extract("_t", METRIC_SAMPLE, 2).cast("double").alias("value"))
               .filter(F.col("name").isin(*SNAPSHOT_METRICS)))
    last = samples.groupBy("run_id", "role", "name").agg(F.max_by("value", "line_no").alias("value"))
    wide = (last.groupBy("run_id", "role").pivot("name", list(SNAPSHOT_METRICS))
            .agg(F.first("value")))
    cols = []
    for metric, column in SNAPSHOT_METRICS.items():
        v = F.col(metric)
        if column.endswith("_events") or column == "consumer_lag_records":
            cols.append(v.cast("long").alias(column))
        else:
            cols.append(round_half_even(v, 2).alias(column))
    return wide.select("run_id", "role", *cols)


def run_rollup(batches: DataFrame) -> DataFrame:
    """Per run and role: summed batch counts, processed-weighted mean latency, and the
    worst batch p95 and p99 (2 places, half to even)."""
    weighted = F.col("avg_latency_seconds").isNotNull() & (F.col("processed_count") > 0)
    return batches.groupBy("run_id", "role").agg(
        F.sum("processed_count").alias("processed_events"),
        F.sum("invalid_count").alias("invalid_events"),
        F.sum("deduplicated_count").alias("deduplicated_events"),
        F.sum("breach_count").alias("breach_events"),
        round_half_even(F.try_divide(F.sum(F.when(weighted, F.col("avg_latency_seconds") * F.col("processed_count"))),
                              F.sum(F.when(weighted, F.col("processed_count")))), 2)
        .alias("avg_end_to_end_latency_seconds"),
        round_half_even(F.max("p95_latency_seconds"), 2).alias("p95_end_to_end_latency_seconds"),
        round_half_even(F.max("p99_latency_seconds"), 2).alias("p99_end_to_end_latency_seconds"))


def merge_hot_cold_metrics(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """For split runs: one metrics record, latency and throughput from the hot process
    (even when null or missing) and everything else from the cold one."""
    split = runs.filter(F.col("pipeline") == "split").select("run_id")
    s = snapshots.join(split, "run_id", "left_semi").filter(F.col("role").isin("hot", "cold"))
    pick = []
    for column in schemas.SNAPSHOT_COLUMNS:
        owner = "hot" if column in HOT_FIELDS else "cold"
        pick.append(F.max_by(F.col(column), F.when(F.col("role") == owner, F.lit(1))).alias(column))
    return s.groupBy("run_id").agg(*pick)


def archive_inventory(listing: DataFrame) -> DataFrame:
    """Per run: data files in its processed, quarantine and breach-window archives.

    A data file's base name is not empty and starts with neither '_' nor '.'.
    """
    path_re = r"/runs/([^/]+)/([^/]+)/"
    base = F.substring_index("path", "/", -1)
    files = (listing.filter(F.col("path").rlike(path_re))
             .select(F.regexp_extract("path", path_re, 1).alias("run_id"),
                     F.regexp_extract("path", path_re, 2).alias("kind"),
                     ((base != "") & ~base.startswith("_") & ~base.startswith(".")).alias("_data")))
    return files.groupBy("run_id").agg(*[
        F.count_if(F.col("_data") & (F.col("kind") == kind)).alias(column)
        for kind, column in ARCHIVE_KINDS.items()])


def run_report(runs: DataFrame, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """One report row per run with logs: producer figures, stream counts and latencies
    (metrics snapshot first, batch-log rollup second), rates of the input and archive
    file counts."""
    with_logs = runs.select("run_id", "pipeline").join(lines.select("run_id").distinct(), "run_id", "left_semi")
    producer = parse_producer_logs(lines)
    snapshots = parse_metric_snapshots(lines)
    baseline_snap = (snapshots.filter(F.col("role") == "stream").drop("role")
                     .join(runs.filter(F.col("pipeline") != "split").select("run_id"), "run_id", "left_semi"))
    snapshot = baseline_snap.unionByName(merge_hot_cold_metrics(snapshots, runs))

    rollups = run_rollup(parse_batch_logs(lines))
    stream_roll = rollups.filter(F.col("role") == "stream").drop("role")
    cold = rollups.filter(F.col("role") == "cold").select("run_id", *COUNT_FIELDS)
    hot = rollups.filter(F.col("role") == "hot").select("run_id", *LATENCY_FIELDS)
    split_roll = (cold.join(hot, "run_id", "full")
                  .join(runs.filter(F.col("pipeline") == "split").select("run_id"), "run_id", "left_semi"))
    rollup = (stream_roll.join(runs.filter(F.col("pipeline") != "split").select("run_id"), "run_id", "left_semi")
              .unionByName(split_roll.select(*stream_roll.columns)))

    snap = snapshot.select("run_id", *[F.col(c).alias("s_" + c) for c in COUNT_FIELDS + LATENCY_FIELDS],
                           F.lit(True).alias("_has_snap"))
    roll = rollup.select("run_id", *[F.col(c).alias("r_" + c) for c in COUNT_FIELDS + LATENCY_FIELDS],
                         F.lit(True).alias("_has_roll"))
    d = (with_logs.join(snap, "run_id", "left").join(roll, "run_id", "left")
         .join(producer, "run_id", "left").join(archive_inventory(listing), "run_id", "left"))
    has_snap = F.coalesce(F.col("_has_snap"), F.lit(False))
    has_roll = F.coalesce(F.col("_has_roll"), F.lit(False))
    out = [F.col("run_id")]
    for c in COUNT_FIELDS:
        out.append(F.when(has_snap, F.col("s_" + c))
                   .when(has_roll, F.coalesce(F.col("r_" + c), F.lit(0).cast("long")))
                   .otherwise(F.lit(0).cast("long")).alias(c))
    for c in LATENCY_FIELDS:
        out.append(F.when(has_snap, F.coalesce(F.col("r_" + c), F.col("s_" + c)))
                   .when(has_roll, F.col("r_" + c)).alias(c))
    source = (F.when(has_snap, F.lit("metrics_endpoint")).when(has_roll, F.lit("stream_logs"))
              .otherwise(F.lit("unavailable")))
    d = d.select(*out, "input_events", "throughput_eps", source.alias("stream_metrics_source"),
                 *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ARCHIVE_KINDS.values()])
    rates = run_quality_rates(d)
    bootstrap = (F.col("input_events").isNull() & F.col("throughput_eps").isNull()
                 & F.col("avg_end_to_end_latency_seconds").isNull()
                 & F.col("p95_end_to_end_latency_seconds").isNull()
                 & F.coalesce(F.col("processed_events") == 0, F.lit(True))
                 & F.coalesce(F.col("invalid_events") == 0, F.lit(True))
                 & F.coalesce(F.col("deduplicated_events") == 0, F.lit(True))
                 & F.coalesce(F.col("breach_events") == 0, F.lit(True)))
    return (d.join(rates.drop("input_events"), "run_id", "left")
            .select("run_id", *COUNT_FIELDS, *LATENCY_FIELDS, "input_events", "throughput_eps",
                    "invalid_rate_pct", "deduplication_rate_pct", "processed_rate_pct",
                    "stream_metrics_source", *ARCHIVE_KINDS.values(),
                    F.when(bootstrap, F.lit("bootstrap")).otherwise(F.lit("completed")).alias("status")))


def run_quality_rates(report: DataFrame) -> DataFrame:
    """Invalid, deduplicated and processed events as percentages of the input count
    (2 places, half to even); null unless the input is positive."""
    n = F.col("input_events")

    def rate(c: str) -> Column:
        return F.when(n > 0, round_half_even(F.col(c) * 100.0 / n, 2))

    return report.select("run_id", "input_events",
                         rate("invalid_events").alias("invalid_rate_pct"),
                         rate("deduplicated_events").alias("deduplication_rate_pct"),
                         rate("processed_events").alias("processed_rate_pct"))


def compare_runs(report: DataFrame, runs: DataFrame) -> DataFrame:
    """Per pipeline and scenario: min, max and mean over trials of latency and throughput,
    and the split design's mean-latency improvement over baseline in the same scenario."""
    d = report.join(runs.select("run_id", "pipeline", "scenario"), "run_id")
    measures = {"avg_latency": "avg_end_to_end_latency_seconds",
                "p95_latency": "p95_end_to_end_latency_seconds",
                "throughput_eps": "throughput_eps"}
    aggs = [F.count(F.lit(1)).alias("runs")]
    for short, column in measures.items():
        aggs += [F.min(column).alias("min_" + short), F.max(column).alias("max_" + short),
                 F.avg(column).alias("mean_" + short)]
    g = d.groupBy("pipeline", "scenario").agg(*aggs)
    base = g.filter(F.col("pipeline") == "baseline").select(
        "scenario", F.col("mean_avg_latency").alias("_base"))
    improvement = F.when(
        (F.col("pipeline") == "split") & (F.col("_base") != 0) & F.col("mean_avg_latency").isNotNull(),
        100.0 * (F.col("_base") - F.col("mean_avg_latency")) / F.col("_base"))
    return (g.join(base, "scenario", "left")
            .select("pipeline", "scenario", *[c for c in g.columns if c not in ("pipeline", "scenario")],
                    improvement.alias("avg_latency_improvement_pct")))
