import datetime as dt
import json

from coldtrail import schemas
from coldtrail.operators import ingest


def message(offset, event, device="d1", temperature=5.0):
    # Readings made up for the test.
    reading = {"event_id": event, "device_id": device, "event_time": "2030-06-01T10:00:00Z", "temperature_c": temperature,
               "door_open": False, "battery_pct": 50}
    return 0, offset, dt.datetime(2030, 6, 1, 10, 0, offset), bytearray(json.dumps(reading).encode())


def test_one_pass_gives_the_same_processed_readings_as_separate_steps(spark):
    rows = [message(0, "a"), message(1, "a", temperature=7.0), message(2, "b", temperature=9.5), message(3, "c", device="unknown"),
            message(4, "e", temperature=99.0), message(4, "e", temperature=99.0)]
    registry = spark.createDataFrame([("d1", "f1", "Facility", "District", "State", 2.0, 8.0, "fridge")], schemas.LOOKUP)
    classified, lookup = ingest.classify_messages(spark.createDataFrame(rows, schemas.MESSAGES)), ingest.device_lookup(registry)
    outcomes = ingest.message_outcomes(classified, lookup)
    processed = ingest.processed_rows(outcomes)
    apart = ingest.processed_events(ingest.deduplicate_events(ingest.split_valid(classified)[0]), lookup)
    assert processed.columns == apart.columns
    assert sorted(map(tuple, processed.collect())) == sorted(map(tuple, apart.collect()))
    assert sorted((r.event_id, r.breach_status) for r in processed.collect()) == [("a", "safe"), ("b", "breach")]
    assert ingest.quarantine_rows(outcomes).count() == 2


def test_events_seen_before_leave_no_reading_but_rejects_stay(spark):
    rows = [message(0, "a"), message(1, "b"), message(2, "a", temperature=99.0), message(3, "b"), message(3, "b"), message(4, "c")]
    classified = ingest.classify_messages(spark.createDataFrame(rows, schemas.MESSAGES), distinct=False)
    seen = spark.createDataFrame([("a",), ("c",), ("z",)], "event_id string")
    assert sorted((r.event_id, r.offset) for r in ingest.first_arrivals(classified, seen).collect()) == [("a", 2), ("b", 1)]
