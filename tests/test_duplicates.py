import datetime as dt
import os
import tempfile

import pytest

from coldtrail import schemas
from coldtrail.operators import ingest
from coldtrail.streaming.duplicates import read_copies, start_exact_dedup

T0 = dt.datetime(2030, 6, 3, 10, 0, 0, tzinfo=dt.timezone.utc)
DAY = 86400
MSG = '{"event_id":"%s","device_id":"%s","event_time":"2030-06-03T10:00:00%s","temperature_c":%s,"door_open":false,"battery_pct":50}'
# Messages made up for the test: (event, device, arrival second, zone, temperature); the offset is the position.
MESSAGES = [
    ("a", "d1", 0.0, "Z", "5.0"), ("b", "d1", 1.0, "Z", "5.0"),
    ("a", "d1", 1.5, "+00:00", "5.00"),       # the same reading in other notation
    ("a", "d1", 2.0, "Z", "5.5"), ("A", "d1", 3.0, "Z", "5.0"),
    ("b", "D1", 4.0, "Z", "5.0"),             # devices are compared exactly
    ("c", "d2", 5.0, "Z", "99"), ("c", "d2", 6.0, "Z", "5.0"),  # an invalid message is no first copy
    ("a", "d1", 40.0 * DAY, "Z", "5.0"), ("c", "d2", 41.0 * DAY, "Z", "5.0"), ("e", "d2", 42.0 * DAY, "Z", "5.0"),
]
ROWS = [(0, k, T0 + dt.timedelta(seconds=s), (MSG % (e, d, zone, t)).encode()) for k, (e, d, s, zone, t) in enumerate(MESSAGES)]
COPIES = [(2, "a", 0, 1.5, False), (3, "a", 0, 2.0, True), (5, "b", 1, 3.0, True), (8, "a", 0, 40.0 * DAY, False),
          (9, "c", 7, 41.0 * DAY - 6, False)]


@pytest.mark.parametrize("borders", [(), (2, 8), (1, 3, 4, 6, 7, 9, 10)])
def test_every_copy_is_found_whatever_the_batches(spark, borders):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cuts = [0, *borders, len(ROWS)]
    for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        rows = ROWS[start:stop] + ROWS[max(start - 1, 0):start + 1]  # some messages are delivered twice
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(f"{root}/topic/b{i}")
    start_exact_dedup(spark, f"{root}/topic/b*", root, max_per_trigger=1).awaitTermination()
    copies = read_copies(spark, root).select("offset", "event_id", "first_offset", "age_seconds", "reading_changed")
    assert sorted(map(tuple, copies.collect())) == COPIES
    kept = spark.read.parquet(os.path.join(root, "kept")).select("event_id", "offset")
    valid = ingest.split_valid(ingest.classify_messages(spark.createDataFrame(ROWS, schemas.MESSAGES)))[0]
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, ingest.deduplicate_events(valid).select("event_id", "offset").collect()))
