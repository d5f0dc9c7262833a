import datetime as dt

from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.operators import health
from coldtrail.plans import health as health_plans
from coldtrail.plans import telemetry

UTC = dt.timezone.utc


def test_consumer_lag_sums_per_partition(spark):
    t = dt.datetime(2030, 6, 3, 10, tzinfo=UTC)
    msgs = spark.createDataFrame([(0, 14, t, b"x"), (0, 15, t, b"x"), (1, 9, t, b"x"),
                                  (1, 30, t + dt.timedelta(hours=3), b"x")], schemas.MESSAGES)
    polls = spark.createDataFrame([(t + dt.timedelta(minutes=1), 0, 20), (t + dt.timedelta(minutes=1), 1, 12),
                                   (t + dt.timedelta(minutes=1), 1, 12), (t - dt.timedelta(minutes=1), 0, 20),
                                   (t + dt.timedelta(hours=5), 1, 31)],
                                  "polled_at timestamp, partition int, end_offset long")
    out = {(r.polled_at.replace(tzinfo=None), r.partition): (r.consumed_offset, r.lag)
           for r in health.consumer_lag(msgs, polls).collect()}
    base = t.replace(tzinfo=None)
    assert out == {(base + dt.timedelta(minutes=1), 0): (15, 4), (base + dt.timedelta(minutes=1), 1): (9, 2),
                   (base - dt.timedelta(minutes=1), 0): (None, 0), (base + dt.timedelta(hours=5), 1): (30, 0)}


def test_batch_counts_law_and_totals(spark, tiny):
    counts = health_plans.batch_counts(spark, tiny)
    bad = counts.filter(F.col("input_count") != F.col("processed_count") + F.col("invalid_count")
                        + F.col("deduplicated_count"))
    assert bad.count() == 0
    totals = counts.agg(*[F.sum(c).alias(c) for c in ("input_count", "processed_count", "invalid_count")]).first()
    assert totals.input_count == telemetry.classify_messages(spark, tiny).count()
    assert totals.processed_count == telemetry.processed_events(spark, tiny).count()
    assert totals.invalid_count == telemetry.quarantine_records(spark, tiny).count()


def test_event_latency_against_batch_end(spark):
    t = dt.datetime(2030, 6, 3, 12, 0, 5, tzinfo=UTC)
    df = spark.createDataFrame([(t, "2030-06-03T12:00:09Z", t), (t, "2030-06-03T12:00:08Z", t), (t, None, t)],
                               "kafka_ingest_ts timestamp, replay_sent_at string, event_ts timestamp")
    (r,) = health.event_latency(df).collect()
    assert (r.processed_count, r.avg_latency_seconds, r.p95_latency_seconds) == (3, 21.5, 22.0)
    (lag,) = health.event_time_lag(df).collect()
    assert lag.watermark_delay_seconds == 25.0 + 600.0


def test_running_counters_and_gauges(spark):
    p1, p2 = dt.datetime(2030, 6, 3, 10), dt.datetime(2030, 6, 3, 11)
    rows = [("r", "stream", p1, 0, p1 + dt.timedelta(seconds=30), 4, 1, 1, 1, 0.5),
            ("r", "stream", p1, 1, p1 + dt.timedelta(seconds=60), 11, 2, 3, 4, None),
            ("r", "stream", p2, 1, p2 + dt.timedelta(seconds=30), 5, 1, 0, 2, 1.25)]
    df = spark.createDataFrame(
        [(a, b, c, d, e, f, g, h, i, lat, lat, None, 1.0, 3, None, None, 0) for a, b, c, d, e, f, g, h, i, lat in rows],
        "run_id string, role string, process_started_at timestamp, batch_id long, trigger_at timestamp, "
        "processed_count long, invalid_count long, deduplicated_count long, breach_count long, "
        "avg_latency_seconds double, p95_latency_seconds double, p99_latency_seconds double, "
        "duration_seconds double, states_written long, event_time_lag_p95_seconds double, "
        "watermark_delay_seconds double, valid_count long")
    got = [(r.processed_total, r.invalid_total, r.deduplicated_total, r.breach_total, r.restarts)
           for r in health.running_counters(df).orderBy("trigger_at").collect()]
    assert got == [(4, 1, 1, 1, 1), (15, 3, 4, 5, 1), (20, 1, 0, 2, 2)]
    gauges = [r.avg_latency_seconds for r in health.latest_gauges(df).orderBy("trigger_at").collect()]
    assert gauges == [0.5, 0.5, 1.25]
    thr = {r.batch_id: r.states_per_second for r in health.batch_throughput(df.filter("batch_id = 0")).collect()}
    assert thr == {0: 3.0}


def test_event_time_lag_and_state_latency_by_hand(spark):
    # 20 readings of 20 devices, sent 1 to 20 s before the batch ends at 12:00:30; device d1
    # reported earlier as well, and only its latest state counts.
    end = dt.datetime(2030, 6, 3, 12, 0, 30, tzinfo=UTC)
    landed = end - dt.timedelta(seconds=1)
    rows = [(f"d{i}", f"e{i}", 0, i, landed, end - dt.timedelta(seconds=i)) for i in range(1, 21)]
    rows.append(("d1", "e0", 0, 0, landed, end - dt.timedelta(seconds=25)))
    df = spark.createDataFrame(rows, "device_id string, event_id string, partition int, offset long, "
                                     "kafka_ingest_ts timestamp, event_ts timestamp")
    df = df.withColumn("replay_sent_at", F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    (lag,) = health.event_time_lag(df).collect()
    assert (lag.event_time_lag_p95_seconds, lag.watermark_delay_seconds) == (20.0, 601.0)
    (r,) = health.state_latency(df).collect()
    assert (r.states_written, r.avg_latency_seconds, r.p95_latency_seconds, r.p99_latency_seconds) == (20, 10.5, 19.0, 20.0)
