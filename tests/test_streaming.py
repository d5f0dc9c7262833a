import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.operators import ingest
from coldtrail.streaming import watermark

UTC = dt.timezone.utc
T0 = dt.datetime(2030, 6, 3, 10, 0, 0, tzinfo=UTC)
MSG = ('{"event_id":"%s","device_id":"%s","event_time":"%s","replay_sent_at":"2030-06-03T10:00:00Z",'
       '"temperature_c":%s,"door_open":false,"battery_pct":50}')

# Readings made up for the test, in three micro-batches: (event, device, event minute, temperature).
BATCHES = [
    [("e1", "d", 0, "5.0"), ("e2", "d", 0, "NaN"), ("e3", "zz", 0, "5.0")],
    [("e1", "d", 0, "9.9"), ("e4", "d", 5, "9.5"), ("e3", "zz", 0, "5.0")],
    [("e5", "d", 1, "4.0"), ("e6", "k", 2, "1.0"), ("e2", "d", 0, "NaN")],
]


def stage(spark, folder, batches=BATCHES, minutes_apart=10):
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for event, device, minute, temp in batch:
            when = (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")
            rows.append((offset % 2, offset, T0 + dt.timedelta(minutes=minutes_apart * i, seconds=offset),
                         (MSG % (event, device, when, temp)).encode()))
            offset += 1
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    return os.path.join(folder, "b*")


def lookup(spark):
    return spark.createDataFrame([("d", "F1", "Fac", None, None, 2.0, 8.0, None),
                                  ("k", "F1", "Fac", None, None, 2.0, 8.0, None)], schemas.LOOKUP)


def everything(spark, folder):
    return spark.read.parquet(folder)


@pytest.fixture(scope="module")
def topic(spark):
    return stage(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def batch_results(spark, topic):
    msgs = spark.read.parquet(topic)
    classified = ingest.classify_messages(msgs)
    dedup = ingest.deduplicate_events(ingest.split_valid(classified)[0])
    return (ingest.processed_events(dedup, lookup(spark)),
            ingest.quarantine_records(classified, dedup, lookup(spark)))


def keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def late_topic(spark):
    # Readings made up for the test: e4 is over an hour late, and e3's record is landed twice.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = stage(spark, folder, [[("e1", "d", 0, "9.5")], [("e2", "d", 120, "5.0")], [("e3", "d", 125, "5.0")],
                                  [("e4", "d", 30, "9.5"), ("e5", "d", 126, "5.0")]])
    spark.read.parquet(f"{folder}/b2").coalesce(1).write.mode("append").parquet(f"{folder}/b2")
    return topic


def drain(df, name):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = (df.writeStream.format("parquet").option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/ck")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return df.sparkSession.read.parquet(f"{root}/{name}"), query


def valid_stream(spark, topic):
    messages = spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", 1).parquet(topic)
    return ingest.split_valid(ingest.classify_messages(messages, distinct=False))[0]


def test_late_policy_drops_late_readings_and_counts_only_them(spark, late_topic):
    kept, query = drain(watermark.stream_late_data(valid_stream(spark, late_topic), "10 minutes"), "kept")
    assert keys(kept, ["event_id"]) == [("e1",), ("e2",), ("e3",), ("e5",)]
    assert watermark.late_rows(query) == 1
    everything_kept, _ = drain(watermark.stream_late_data(valid_stream(spark, late_topic), "10 minutes", "keep"), "all")
    assert everything_kept.count() == 6


def test_breach_windows_come_once_their_watermark_has_passed(spark, late_topic):
    processed = watermark.enrich_stream(watermark.stream_deduplicate(valid_stream(spark, late_topic)), lookup(spark))
    windows, _ = drain(watermark.stream_breach_windows(processed, None), "windows")
    found = keys(windows.withColumn("start", F.date_format("window.start", "HH:mm")),
                 ["start", "facility_id", "total_records", "breach_records"])
    assert found == [("10:00", "F1", 1, 1)]
