import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.operators import monitoring
from coldtrail.streaming.alerts import PROCESSOR_DOWN, read_alerts, start_alerts

T0 = dt.datetime(2030, 6, 3, 10, 0, 0, tzinfo=dt.timezone.utc)
NAN = float("nan")
LATENCY, LAG, BATCH = monitoring.AVG_LATENCY, monitoring.CONSUMER_LAG, monitoring.BATCH_ID


def series(instance, name, values, step=15, run="r1"):
    """Samples made up for the test, ``step`` seconds apart; None leaves one out."""
    return [(run, instance, T0 + dt.timedelta(seconds=k * step), name, v) for k, v in enumerate(values) if v is not None]


SAMPLES = [
    *series("hot", LATENCY, [6.0, 7.0, 6.0, 6.5, 6.0, 9.0, NAN, 6.0, 5.0, 8.0, 8.0, 8.0, 8.0, 8.0, 11.0]),
    *series("cold", LATENCY, [6.0, 6.0, 6.0, 6.0, 5.0]),                      # pending only
    *series("hot", LAG, [2000.0] * 4 + [None] * 5 + [1500.0, 1000.0]),        # missing scrapes do not end a streak
    *series("hot", BATCH, [1.0, 2.0, 3.0, None, 4.0, None, None, 5.0, 6.0]),  # a gap of exactly 30 s is none
    *series("cold", BATCH, [1.0] * 15),
    *series("replay-0", BATCH, [1.0]),                                        # the producer is no stream process
    *series("hot", BATCH, [1.0, 2.0], run="r2"),
]
SAMPLES += SAMPLES[3:9]                                                       # the collector repeats samples


def run(spark, borders):
    """The folder of the log when the samples arrive in micro-batches that begin at ``borders``."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = sorted(SAMPLES, key=lambda row: row[2])
    cuts = [0, *borders, len(ordered)]
    for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(ordered[start:stop], schemas.METRIC_SAMPLES).coalesce(1).write.parquet(f"{root}/samples/b{i}")
    for query in start_alerts(spark, f"{root}/samples/b*", root, max_per_trigger=1):
        query.awaitTermination()
    return root


@pytest.mark.parametrize("borders", [(), (7, 30), (1, 2, 11, 12, 13, 25, 33, 34, 50, 61)])
def test_alerts_do_not_depend_on_batches(spark, borders):
    root = run(spark, borders)
    seconds = [(F.unix_seconds(c) - int(T0.timestamp())).alias(c) for c in ("pending_since", "fired_at", "resolved_at")]
    found = {tuple(r) for r in read_alerts(spark, root).select("run_id", "instance", "alertname", *seconds, "peak_value").collect()}
    assert found == {
        ("r1", "hot", "HighLatency", 0, 60, 90, 9.0), ("r1", "hot", "HighLatency", 135, 195, None, 11.0),
        ("r1", "hot", "ConsumerLagBuilding", 0, 135, 150, 2000.0),
        ("r1", "hot", PROCESSOR_DOWN, 60, 90, 105, None), ("r1", "hot", PROCESSOR_DOWN, 120, 150, None, None)}
    once = spark.read.parquet(os.path.join(root, "changes")).where("change <> 'updated'").groupBy("run_id", "instance", "alertname", "pending_since", "change").count()
    assert once.agg(F.max("count")).first()[0] == 1


def test_alerts_agree_with_the_batch_rules(spark):
    found = read_alerts(spark, run(spark, (20, 40))).persist()
    samples = spark.createDataFrame(SAMPLES, schemas.METRIC_SAMPLES)
    keys = ["run_id", "instance", "alertname"]
    raised = found.where(F.col("alertname") != PROCESSOR_DOWN).groupBy(*keys).agg(
        F.count("*").alias("firing_transitions"), (F.count("*") > F.count("resolved_at")).alias("firing_at_end"))
    expected = monitoring.alert_transitions(samples).where("firing_transitions > 0")
    assert set(map(tuple, raised.collect())) == set(map(tuple, expected.select(*raised.columns).collect()))
    down = found.where(F.col("alertname") == PROCESSOR_DOWN).select("run_id", "instance", "pending_since", "fired_at")
    gaps = monitoring.absence_alerts(samples).select("run_id", "instance", "gap_start", "fired_at")
    assert set(map(tuple, down.collect())) == set(map(tuple, gaps.collect()))


def test_no_alerts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(SAMPLES[-1:], schemas.METRIC_SAMPLES).write.parquet(f"{root}/samples")
    for query in start_alerts(spark, f"{root}/samples", root):
        query.awaitTermination()
    assert read_alerts(spark, root).collect() == []
