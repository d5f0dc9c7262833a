"""Metric-sample analytics: counter increases, alert rules, dashboard KPIs and run settlement.

Input is a long table of scraped samples ``(run_id, instance, ts, name, value)`` for any
number of runs.  Per-series ordered logic uses the chunked helpers of
:mod:`coldtrail.functions.sequences`, so a long series is never one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.numeric import not_nan
from coldtrail.functions.sequences import running, with_previous
from coldtrail.functions.timeparse import bucket_start, epoch_bucket, seconds_between

PRODUCER_INSTANCE = "replay-0"
SERIES = ["run_id", "instance", "name"]
COUNTERS = {
    "processed": "stream_processed_events_total",
    "invalid": "stream_invalid_events_total",
    "deduplicated": "stream_deduplicated_events_total",
    "breach": "stream_breach_events_total",
}
AVG_LATENCY = "stream_latest_batch_avg_latency_seconds"
P95_LATENCY = "stream_latest_batch_p95_latency_seconds"
P99_LATENCY = "stream_latest_batch_p99_latency_seconds"
INGEST_TO_STATE_P95 = "stream_latest_batch_ingest_to_state_p95_seconds"
THROUGHPUT = "stream_observed_throughput_eps"
CONSUMER_LAG = "stream_consumer_lag_records"
BATCH_ID = "stream_latest_batch_id"
RESTART_COUNT = "stream_pod_restart_count"
QUERIES_ACTIVE = "stream_queries_active"


def _hour(ts: str = "ts") -> Column:
    return epoch_bucket(F.col(ts), 3600)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Scrapes repeated by the collector count once."""
    return samples.dropDuplicates(["run_id", "instance", "name", "ts"])


def stream_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("instance") != PRODUCER_INSTANCE)


def counter_increase(samples: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per counter series and epoch-aligned bucket: the sum of observed steps.

    A step is the value minus the previous value, or the value itself when it dropped
    (a restart reset the counter).  NaN samples are skipped; nothing is extrapolated.
    """
    s = (distinct_samples(samples).filter(F.col("name").isin(*COUNTERS.values()))
         .filter(not_nan(F.col("value"))))
    s = with_previous(s, SERIES, ["ts"], ["value"], _hour())
    step = F.when(F.col("value") < F.col("prev_value"), F.col("value")).otherwise(
        F.col("value") - F.col("prev_value"))
    return (s.filter(F.col("prev_exists"))
            .groupBy(*SERIES, bucket_start(F.col("ts"), bucket_seconds).alias("bucket_start"))
            .agg(F.sum(step).alias("increase")))


@dataclass(frozen=True)
class AlertRule:
    name: str
    metric: str
    threshold: float
    for_seconds: float


# Alert rules: metric above threshold for the given time.
DEFAULT_RULES = (
    AlertRule("HighLatency", AVG_LATENCY, 5.0, 60.0),
    AlertRule("ConsumerLagBuilding", CONSUMER_LAG, 1000.0, 120.0),
)


def alert_states(samples: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Every distinct sample of each rule's metric with its alert state: ``firing`` once
    the condition has held for the rule's duration, ``pending`` before, else ``inactive``.

    A streak is a maximal run of consecutive true samples; missing scrapes do not break
    it, and NaN is false.
    """
    rule_rows = samples.sparkSession.createDataFrame(
        [(r.name, r.metric, r.threshold, r.for_seconds) for r in rules],
        "alertname string, name string, threshold double, for_seconds double")
    s = (distinct_samples(samples).join(F.broadcast(rule_rows), "name")
         .withColumn("_true", not_nan(F.col("value")) & (F.col("value") > F.col("threshold"))))
    keys = ["run_id", "instance", "alertname"]
    s = with_previous(s, keys, ["ts"], ["_true"], _hour())
    starts = F.col("_true") & ~F.coalesce(F.col("prev__true"), F.lit(False))
    s = running(s, keys, ["ts"], _hour(), maxes={"_streak_start": F.when(starts, F.col("ts"))})
    held = seconds_between(F.col("ts"), F.col("_streak_start"))
    state = (F.when(~F.col("_true"), F.lit("inactive"))
             .when(held >= F.col("for_seconds"), F.lit("firing")).otherwise(F.lit("pending")))
    return s.select("run_id", "instance", "alertname", "ts", "value", state.alias("state"))


def sustained_alerts(samples: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Pending and firing alert samples."""
    return alert_states(samples, rules).filter(F.col("state") != "inactive")


def alert_transitions(samples: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per run, instance and rule: how often the alert started firing, and whether it
    fires at the last sample."""
    keys = ["run_id", "instance", "alertname"]
    s = alert_states(samples, rules).withColumn("_firing", F.col("state") == "firing")
    s = with_previous(s, keys, ["ts"], ["_firing"], _hour())
    entered = F.col("_firing") & ~F.coalesce(F.col("prev__firing"), F.lit(False))
    return s.groupBy(*keys).agg(F.count_if(entered).alias("firing_transitions"),
                                F.max_by("_firing", "ts").alias("firing_at_end"))


def absence_alerts(samples: DataFrame, gap_seconds: float = 30.0) -> DataFrame:
    """Gaps longer than ``gap_seconds`` in a stream process's batch-id reports, including
    the stretch from its last report to the run's last scrape."""
    as_of = samples.groupBy("run_id").agg(F.max("ts").alias("_as_of"))
    s = (stream_samples(samples).filter(F.col("name") == BATCH_ID)
         .select("run_id", "instance", "ts").distinct())
    keys = ["run_id", "instance"]
    between = (with_previous(s, keys, ["ts"], ["ts"], _hour())
               .filter(F.col("prev_exists"))
               .select(*keys, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end")))
    tail = (s.groupBy(*keys).agg(F.max("ts").alias("gap_start")).join(as_of, "run_id")
            .select(*keys, "gap_start", F.col("_as_of").alias("gap_end")))
    gaps = between.unionByName(tail).withColumn(
        "gap_seconds", seconds_between(F.col("gap_end"), F.col("gap_start")))
    return (gaps.filter(F.col("gap_seconds") > gap_seconds)
            .withColumn("fired_at", F.col("gap_start") + F.make_dt_interval(secs=F.lit(gap_seconds))))


def _latest_counters(samples: DataFrame) -> DataFrame:
    """Per run and stream instance, each counter's latest non-NaN value."""
    s = (stream_samples(samples).filter(F.col("name").isin(*COUNTERS.values()))
         .filter(not_nan(F.col("value"))))
    return s.groupBy("run_id", "instance", "name").agg(F.max_by("value", "ts").alias("value"))


def dashboard_quality_rates(samples: DataFrame) -> DataFrame:
    """Per run: latest counters summed over instances, and the dashboard's invalid and
    deduplication rates (of processed + invalid) and breach rate (of processed)."""
    latest = _latest_counters(samples)
    totals = latest.groupBy("run_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == metric, F.col("value"))), F.lit(0.0)).alias(key + "_events")
        for key, metric in COUNTERS.items()])
    seen = F.greatest(F.col("processed_events") + F.col("invalid_events"), F.lit(1.0))
    return totals.select(
        "run_id", "processed_events", "invalid_events", "deduplicated_events", "breach_events",
        (100.0 * F.col("invalid_events") / seen).alias("invalid_rate_pct"),
        (100.0 * F.col("deduplicated_events") / seen).alias("deduplication_rate_pct"),
        (100.0 * F.col("breach_events") / F.greatest(F.col("processed_events"), F.lit(1.0)))
        .alias("breach_rate_pct"))


def _of(metric: str) -> Column:
    return F.when(F.col("name") == metric, F.col("value"))


def range_kpis(samples: DataFrame) -> DataFrame:
    """Per run and stream instance: mean latency gauges, peak throughput, peak lag."""
    s = distinct_samples(stream_samples(samples)).filter(not_nan(F.col("value")))
    return s.groupBy("run_id", "instance").agg(
        F.avg(_of(AVG_LATENCY)).alias("avg_latency"),
        F.avg(_of(P95_LATENCY)).alias("p95_latency"),
        F.avg(_of(P99_LATENCY)).alias("p99_latency"),
        F.avg(_of(INGEST_TO_STATE_P95)).alias("ingest_to_state_p95"),
        F.max(_of(THROUGHPUT)).alias("peak_throughput_eps"),
        F.max(_of(CONSUMER_LAG)).alias("peak_consumer_lag"))


def sla_status(samples: DataFrame, step_seconds: int = 15) -> DataFrame:
    """Per run and instant: worst gauges over instances, the latency traffic light
    (green below 5 s, yellow below 8 s, red from 8 s) and baseline or split mode."""
    s = (stream_samples(samples).filter(not_nan(F.col("value")))
         .withColumn("instant", bucket_start(F.col("ts"), step_seconds)))
    out = s.groupBy("run_id", "instant").agg(
        F.max(_of(AVG_LATENCY)).alias("max_avg_latency"),
        F.max(_of(P95_LATENCY)).alias("max_p95_latency"),
        F.max(_of(THROUGHPUT)).alias("max_throughput_eps"),
        F.max(_of(CONSUMER_LAG)).alias("max_consumer_lag"),
        F.count_distinct(F.when(F.col("name") == AVG_LATENCY, F.col("instance"))).alias("reporting_instances"))
    lat = F.col("max_avg_latency")
    return out.withColumn(
        "mode", F.when(F.col("reporting_instances") == 1, F.lit("baseline"))
        .when(F.col("reporting_instances") == 2, F.lit("split"))).withColumn(
        "latency_level", F.when(lat < 5, F.lit("green")).when(lat < 8, F.lit("yellow"))
        .when(lat >= 8, F.lit("red")))


def cost_per_gb(samples: DataFrame, hourly: float = 0.196, fixed: float = 0.0005,
                event_bytes: int = 200) -> DataFrame:
    """Per run: replay duration and events sent, the run's compute cost and its cost per
    gigabyte of telemetry."""
    s = samples.filter(F.col("name").startswith("replay_"))
    runs = s.groupBy("run_id").agg(
        F.max(F.when(not_nan(F.col("value")), _of("replay_duration_seconds"))).alias("duration_seconds"),
        F.max(F.when(not_nan(F.col("value")), _of("replay_sent_events_total"))).alias("sent_events"))
    cost = F.lit(hourly) * F.col("duration_seconds") / 3600.0 + F.lit(fixed)
    gb = F.col("sent_events") * F.lit(float(event_bytes)) / 1e9
    return runs.select("run_id", "duration_seconds", "sent_events", cost.alias("run_cost_usd"),
                       F.when(F.col("sent_events") != 0, cost / gb).alias("cost_per_gb"))


def run_settlement(samples: DataFrame, stable_polls: int = 3) -> DataFrame:
    """Per run and stream instance: the first scrape at which the event counters settled.

    A poll's signature is the four counters (missing or NaN as 0, truncated).  The
    signature is stable once it repeats (not all zero); settlement is the first poll
    stable ``stable_polls`` times, or stable once with every input accounted for
    (processed + invalid + deduplicated >= the producer's loaded events).
    """
    expected = (samples.filter((F.col("name") == "replay_loaded_events") & not_nan(F.col("value")))
                .groupBy("run_id").agg(F.max("value").alias("_expected")))
    s = stream_samples(samples)
    counter = {k: F.max(F.when((F.col("name") == m) & not_nan(F.col("value")), F.col("value")))
               for k, m in COUNTERS.items()}
    polls = s.groupBy("run_id", "instance", "ts").agg(
        *[F.coalesce(v, F.lit(0.0)).cast("long").alias(k + "_events") for k, v in counter.items()])
    sig = F.struct(*[F.col(k + "_events") for k in COUNTERS])
    polls = polls.withColumn("_sig", sig)
    keys = ["run_id", "instance"]
    polls = with_previous(polls, keys, ["ts"], ["_sig"], _hour())
    zero = F.struct(*[F.lit(0).cast("long").alias(k + "_events") for k in COUNTERS])
    same = F.coalesce(F.col("prev__sig") == F.col("_sig"), F.lit(False)) & (F.col("_sig") != zero)
    polls = running(polls, keys, ["ts"], _hour(), sums={"_idx": F.lit(1)})
    polls = running(polls, keys, ["ts"], _hour(), maxes={"_reset": F.when(~same, F.col("_idx"))})
    stable = F.col("_idx") - F.col("_reset")
    accounted = (F.col("processed_events") + F.col("invalid_events") + F.col("deduplicated_events")
                 >= F.col("_expected"))
    settled = (stable >= stable_polls) | ((stable >= 1) & F.coalesce(accounted, F.lit(False)))
    polls = polls.join(expected, "run_id", "left").withColumn("_settled", settled)
    first = F.min_by(F.struct("ts", *[k + "_events" for k in COUNTERS]),
                     F.when(F.col("_settled"), F.col("ts")))
    return (polls.groupBy(*keys).agg(first.alias("_s"))
            .select(*keys, F.col("_s.ts").alias("settled_at"),
                    *[F.col("_s." + k + "_events").alias(k + "_events") for k in COUNTERS]))


def recovery_comparison(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per pipeline and stream instance: how fast the process recovers after it was killed.

    A restart shows as a higher restart count.  The process was down from its last scrape before that, is
    ready at the first scrape with all its queries active (two in a ``baseline`` run, one in a
    ``split`` run), and back at work with the next batch id, each sought before the next restart.
    Restarts without such a scrape count, but have no times.
    """
    keys = ["run_id", "instance"]
    s = distinct_samples(stream_samples(samples)).filter(not_nan(F.col("value"))).select(*SERIES, "ts", "value")
    counts = with_previous(s.filter(F.col("name") == RESTART_COUNT), SERIES, ["ts"], ["value"], _hour())
    restarts = counts.filter(F.col("value") > F.col("prev_value")).select(*keys, "ts")
    # A mark before the other samples of its time starts a new life of the process.
    marked = (s.select(*keys, "ts", "name", "value", F.lit(0).alias("_start"))
              .unionByName(restarts.withColumns({"name": F.lit(""), "value": F.lit(0.0), "_start": F.lit(1)})))
    lives = running(marked.withColumn("_later", 1 - F.col("_start")), keys, ["ts", "_later", "name"], _hour(),
                    sums={"_life": F.col("_start")})
    lives = lives.join(runs.select("run_id", "pipeline"), "run_id").filter(F.col("pipeline").isin("baseline", "split"))
    active = (F.col("name") == QUERIES_ACTIVE) & (F.col("value") >= F.when(F.col("pipeline") == "baseline", 2).otherwise(1))
    per_life = lives.groupBy("pipeline", *keys, "_life").agg(
        F.max("ts").alias("_last"), F.min(F.when(active, F.col("ts"))).alias("_ready"))
    first_batch = (lives.filter(F.col("name") == BATCH_ID).join(per_life.select(*keys, "_life", "_ready"), [*keys, "_life"])
                   .filter(F.col("ts") >= F.col("_ready")).groupBy(*keys, "_life").agg(F.min("ts").alias("_batch")))
    before = per_life.select(*keys, (F.col("_life") + 1).alias("_life"), F.col("_last").alias("_down"))
    times = (per_life.filter(F.col("_life") > 0).join(before, [*keys, "_life"]).join(first_batch, [*keys, "_life"], "left")
             .select("pipeline", "instance", seconds_between(F.col("_ready"), F.col("_down")).alias("_recovery"),
                     seconds_between(F.col("_batch"), F.col("_ready")).alias("_first")))
    return times.groupBy("pipeline", "instance").agg(
        F.count("*").alias("restarts"), F.min("_recovery").alias("min_recovery_seconds"),
        F.max("_recovery").alias("max_recovery_seconds"), F.avg("_recovery").alias("mean_recovery_seconds"),
        F.avg("_first").alias("mean_first_batch_seconds"))
