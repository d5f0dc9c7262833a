import datetime as dt
import tempfile

import pytest

from coldtrail import schemas
from coldtrail.operators import health, ingest
from coldtrail.streaming.health_log import HealthLog, outcomes, read_health_log, start_health_log
from tests.compare import spark_rows

T0 = dt.datetime(2030, 6, 3, 10, 59, 0, tzinfo=dt.timezone.utc)
MSG = ('{"event_id":"%s","device_id":"%s","event_time":"%s","replay_sent_at":"%s","temperature_c":%s,'
       '"door_open":false,"battery_pct":50}')
# Readings made up for the test: (event, device, arrival second, temperature).  Slots change every 30 seconds.
READINGS = [("a1", "a", 0, "9.5"), ("b1", "b", 3, "5.0"), ("a2", "a", 7, "5.0"), ("a1", "a", 9, "9.5"), ("x1", "x", 11, "5.0"),
            ("a3", "a", 20, "NaN"), ("b2", "b", 29, "9.0"), ("a1", "a", 31, "9.5"), ("b3", "b", 70, "5.0"), ("a4", "a", 75, "1.0")]


def stage(spark, borders):
    folder, cuts = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [0, *borders, len(READINGS)]
    for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        rows = []
        for k, (event, device, second, temperature) in enumerate(READINGS[start:stop], start):
            now, sent = ((T0 + dt.timedelta(seconds=second - s)).strftime("%Y-%m-%dT%H:%M:%SZ") for s in (2 * k, 1))
            rows.append((k % 2, k, T0 + dt.timedelta(seconds=second), (MSG % (event, device, now, sent, temperature)).encode()))
        spark.createDataFrame(rows + rows[:1], schemas.MESSAGES).coalesce(1).write.parquet(f"{folder}/topic/b{i}")
    return folder, f"{folder}/topic/b*"


def lookup(spark):
    return spark.createDataFrame([(d, "F1", "Fac", None, None, 2.0, 8.0, None) for d in "ab"], schemas.LOOKUP)


@pytest.mark.parametrize("borders", [(), (1, 3, 6, 8)])
def test_records_equal_the_batch_reports_whatever_the_triggers(spark, borders):
    folder, topic = stage(spark, borders)
    start_health_log(spark, topic, lookup(spark), folder, max_per_trigger=1).awaitTermination()
    log = read_health_log(spark, folder)

    classified = ingest.classify_messages(spark.read.parquet(topic))
    processed = ingest.processed_events(ingest.deduplicate_events(ingest.split_valid(classified)[0]), lookup(spark))
    counts = health.batch_counts(classified, lookup(spark)).drop("input_count")
    assert spark_rows(log.select(counts.columns)) == spark_rows(counts)
    some = log.where("processed_count > 0")
    states = health.state_latency(processed).drop("ingest_to_state_p95_seconds")
    assert spark_rows(some.select(states.columns)) == spark_rows(states)
    lag = health.event_time_lag(processed)
    assert spark_rows(some.select(lag.columns)) == spark_rows(lag)
    assert spark_rows(log.where("processed_count = 0").select("states_written", "p95_latency_seconds")) == [(0, None)]

    totals = health.running_counters(log).orderBy("batch_id").collect()
    assert [r.processed_total for r in totals] == [4, 4, 6]
    assert health.latest_gauges(log).count() == health.batch_throughput(log).count() == 3


def test_a_repeated_batch_replaces_its_rows(spark):
    folder, topic = stage(spark, ())
    handler = HealthLog(spark, lookup(spark), folder)
    query = (outcomes(spark.readStream.schema(schemas.MESSAGES).parquet(topic)).writeStream
             .foreachBatch(lambda rows, n: [handler(rows, n), handler(rows, n)] and None)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert [r[0] for r in spark_rows(read_health_log(spark, folder).select("processed_count"))] == [0, 2, 4]
