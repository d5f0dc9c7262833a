"""Alerts raised and resolved while metric samples stream in.

The rules are those of :mod:`coldtrail.operators.monitoring`.  A threshold alert is pending from the
first sample above its limit, is raised once that has held for the rule's time, and is resolved by the
series' next sample that is not above it.  A stream process is down when it has not reported a batch for
some time while other samples of its run go on; its next report resolves the alert.

The state kept between micro-batches is one row per metric series and the last report of each process
of a run, so it does not grow with the length of a run.  Samples must arrive in order of time; a
repeated or older sample changes nothing.  Where micro-batches begin does not change the alerts.

The queries write a log with a row for each change of an alert: ``raised``, ``updated`` (a new peak)
and ``resolved``.  :func:`read_alerts` makes one row per alert of it.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coldtrail import schemas
from coldtrail.operators import monitoring
from coldtrail.session import use_utc
from coldtrail.sinks import archive
from coldtrail.sources.archives import read_processed

PROCESSOR_DOWN = "StreamProcessorDown"
ALERT = ["run_id", "instance", "alertname", "pending_since"]

CHANGE = ("run_id string, instance string, alertname string, change string, pending_us long, fired_us long, "
          "resolved_us long, peak_value double")
LOG = schemas.struct(("run_id", schemas.S), ("instance", schemas.S), ("alertname", schemas.S), ("change", schemas.S),
                     ("pending_since", schemas.TS), ("fired_at", schemas.TS), ("resolved_at", schemas.TS), ("peak_value", schemas.D))
SERIES_STATE = "last_us long, pending_us long, fired_us long, peak_value double"
RUN_STATE = "clock_us long, instances array<string>, reported_us array<long>, down array<boolean>"
REPORTS = "run_id string, instance string, from_us long, to_us long"


def _changes(rows: list[tuple]) -> pd.DataFrame:
    types = {"pending_us": "Int64", "fired_us": "Int64", "resolved_us": "Int64", "peak_value": "float64"}
    return pd.DataFrame(rows, columns=[f.split()[0] for f in CHANGE.split(", ")]).astype(types)


def _follow_series(rules):
    limits = {r.name: (r.threshold, round(r.for_seconds * 1_000_000)) for r in rules}

    def apply(key, chunks, store: GroupState):
        threshold, hold_us = limits[key[2]]
        last, pending, fired, peak = store.get if store.exists else (None, None, None, None)
        logged, rows = peak, []
        samples = pd.concat(list(chunks)).sort_values("us")
        for us, value in zip(samples["us"].tolist(), samples["value"].tolist()):
            if last is not None and us <= last:
                continue
            last = us
            if value > threshold:
                pending, peak = (us, value) if pending is None else (pending, max(peak, value))
                if fired is None and us - pending >= hold_us:
                    fired, logged = us, peak
                    rows.append((*key, "raised", pending, fired, None, peak))
            else:
                if fired is not None:
                    rows.append((*key, "resolved", pending, fired, us, peak))
                pending = fired = peak = None
        if fired is not None and peak != logged:
            rows.append((*key, "updated", pending, fired, None, peak))
        store.update((last, pending, fired, peak))
        yield _changes(rows)

    return apply


def threshold_changes(samples: DataFrame, rules=monitoring.DEFAULT_RULES) -> DataFrame:
    """Changes of the alerts on metrics that stay above a limit."""
    rule_rows = samples.sparkSession.createDataFrame([(r.name, r.metric) for r in rules], "alertname string, name string")
    rows = (samples.join(F.broadcast(rule_rows), "name")
            .select("run_id", "instance", "alertname", F.unix_micros("ts").alias("us"), "value"))
    return rows.groupBy("run_id", "instance", "alertname").applyInPandasWithState(
        _follow_series(rules), CHANGE, SERIES_STATE, "append", GroupStateTimeout.NoTimeout)


def _report_spans(gap_us: int):
    """Join reports of a process that lie at most ``gap_us`` apart into spans, and keep each run's newest
    time (without instance): all that a run's state needs, in few rows however many samples there are."""
    def apply(chunks):
        for samples in chunks:
            clock = samples.groupby("run_id", as_index=False)["us"].max()
            yield clock.assign(instance=None, from_us=clock["us"], to_us=clock["us"])[["run_id", "instance", "from_us", "to_us"]]
            series = ["run_id", "instance"]
            reports = samples[samples["report"]].sort_values([*series, "us"])
            near = (reports[series] == reports[series].shift()).all(axis=1) & (reports["us"].diff() <= gap_us)
            yield (reports.assign(span=(~near).cumsum()).groupby([*series, "span"], as_index=False)["us"]
                   .agg(["min", "max"]).rename(columns={"min": "from_us", "max": "to_us"})[[*series, "from_us", "to_us"]])

    return apply


def _follow_run(gap_us: int):
    def apply(key, chunks, store: GroupState):
        clock, *known = store.get if store.exists else (0, [], [], [])
        processes = {name: (reported, down) for name, reported, down in zip(*known)}
        rows = []

        def log(change, instance, since, resolved=None):
            rows.append((key[0], instance, PROCESSOR_DOWN, change, since, since + gap_us, resolved, None))

        spans = pd.concat(list(chunks)).sort_values("from_us")
        for instance, start, end in zip(spans["instance"], spans["from_us"].tolist(), spans["to_us"].tolist()):
            clock = max(clock, end)
            if instance is None or pd.isna(instance):
                continue
            reported, down = processes.get(instance, (start, False))
            if start - reported > gap_us:
                if not down:
                    log("raised", instance, reported)
                log("resolved", instance, reported, start)
                down = False
            processes[instance] = (max(reported, end), down)
        for instance, (reported, down) in processes.items():
            if not down and clock - reported > gap_us:
                log("raised", instance, reported)
                processes[instance] = (reported, True)
        store.update((clock, list(processes), [r for r, _ in processes.values()], [d for _, d in processes.values()]))
        yield _changes(rows)

    return apply


def absence_changes(samples: DataFrame, gap_seconds: float = 30.0) -> DataFrame:
    """Changes of the alerts on stream processes that stopped reporting batches."""
    gap_us = round(gap_seconds * 1_000_000)
    report = (F.col("name") == monitoring.BATCH_ID) & (F.col("instance") != monitoring.PRODUCER_INSTANCE)
    spans = samples.select("run_id", "instance", F.unix_micros("ts").alias("us"), report.alias("report")).mapInPandas(
        _report_spans(gap_us), REPORTS)
    return spans.groupBy("run_id").applyInPandasWithState(
        _follow_run(gap_us), CHANGE, RUN_STATE, "append", GroupStateTimeout.NoTimeout)


def start_alerts(spark: SparkSession, source: str, root: str, *, rules=monitoring.DEFAULT_RULES, gap_seconds: float = 30.0,
                 fmt: str = "parquet", max_per_trigger: int | None = None, processing_time: str | None = None) -> list:
    """Follow the alerts of the metric samples in the folder ``source``; returns the two queries started,
    one for each kind of rule (Spark allows one such keyed state per query).

    The log of changes is in ``changes`` below ``root``, by ``kind`` and ``batch_id``; a batch that is run
    again replaces its rows.  Without ``processing_time`` the queries end once they have read all samples there are.
    """
    use_utc(spark)
    times = {"pending_us": "pending_since", "fired_us": "fired_at", "resolved_us": "resolved_at"}
    reader = spark.readStream.format(fmt).schema(schemas.METRIC_SAMPLES)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)

    def start(kind: str, changes: DataFrame):
        def write(batch: DataFrame, batch_id: int) -> None:
            archive.write_batch_rows(batch, os.path.join(root, "changes", f"kind={kind}"), batch_id, "parquet")

        log = changes.select("run_id", "instance", "alertname", "change",
                             *[F.timestamp_micros(us).alias(name) for us, name in times.items()], "peak_value")
        writer = log.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(root, "_checkpoint", kind))
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

    return [start("threshold", threshold_changes(reader.load(source), rules)),
            start("absence", absence_changes(reader.load(source), gap_seconds))]


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per alert that was raised: since when it was pending, when it was raised and resolved (null
    while it lasts), and the greatest value so far (null for processes that are down)."""
    changes = read_processed(spark, os.path.join(root, "changes"), LOG)
    return changes.groupBy(*ALERT).agg(F.min("fired_at").alias("fired_at"), F.max("resolved_at").alias("resolved_at"),
                                       F.max("peak_value").alias("peak_value"))
