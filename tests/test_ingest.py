import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.operators import ingest
from coldtrail.plans import telemetry
from tests.bruteforce import classify

T0 = dt.datetime(2030, 6, 3, 10, 0, 0, tzinfo=dt.timezone.utc)
GOOD = ('{"event_id":"%s","device_id":"%s","event_time":"2030-06-03T10:00:00Z","temperature_c":%s,'
        '"door_open":false,"battery_pct":%s}')


def messages(spark, payloads, start=T0):
    """Topic records made up for the test: one per payload, one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((i % 2, i, start + dt.timedelta(seconds=i), value))
    return spark.createDataFrame(rows, schemas.MESSAGES)


def reasons(spark, payloads):
    out = ingest.classify_messages(messages(spark, payloads)).orderBy("offset").collect()
    return [r["invalid_reason"] for r in out]


CASES = [
    ('{"event_id":"e1","device_id":"d","event_time":"2030-06-03T10:00:00Z"', "corrupt_json"),
    ("null", "corrupt_json"),
    ('[{"event_id":"e1"}]', "corrupt_json"),
    (GOOD % ("e1", "d", "5.0", "50") + "}", "corrupt_json"),
    ((GOOD % ("e1", "d", "5.0", "50")).encode() + b"\xff", "corrupt_json"),
    (GOOD % ("e1", "d", '"5.0"', "50"), "corrupt_json"),
    (GOOD % ("e1", "d", "5.0", "50.5"), "corrupt_json"),
    (GOOD.replace("false", '"false"') % ("e1", "d", "5.0", "50"), "corrupt_json"),
    (GOOD[:-1] % ("e1", "d", "5.0", "50") + ',"location_lon":"Infinity"}', "corrupt_json"),
    (GOOD[:-1] % ("e1", "d", "5.0", "50") + ',"location_lon":Infinity,"note":"\\"location_lat\\":\\"NaN\\""}', None),
    (GOOD.replace('"%s"', "%s", 1) % ("true", "d", "NaN", "50"), "corrupt_json"),
    (GOOD[:-1].replace('"%s"', "%s", 1) % ("true", "d", "5.0", "50") + ',"battery_pct":50}', "corrupt_json"),
    (GOOD.replace('"%s"', "%s", 1) % ('{"a":1}', "d", "5.0", "50"), "corrupt_json"),
    (GOOD.replace('"%s"', "%s", 1) % ("[1]", "d", "5.0", "50"), "corrupt_json"),
    (GOOD[:-1] % ("e1", "d", "5.0", "50") + ',"extra":{"device_id":true,"temperature_c":"NaN"}}', None),
    ("", "missing_event_id"),
    ("   ", "missing_event_id"),
    (None, "missing_event_id"),
    ("{}", "missing_event_id"),
    (GOOD % ("  ", "d", "5.0", "50"), "missing_event_id"),
    (GOOD % ("\\t", "d", "5.0", "50"), None),
    (GOOD % ("e1", "", "5.0", "50"), "missing_device_id"),
    (GOOD.replace("2030-06-03T10:00:00Z", "2030-02-30T10:00:00Z") % ("e1", "d", "5.0", "50"), "invalid_event_time"),
    (GOOD.replace("2030-06-03T10:00:00Z", "yesterday") % ("e1", "d", "5.0", "50"), "invalid_event_time"),
    (GOOD % ("e1", "d", "null", "50"), "missing_temperature_c"),
    (GOOD % ("e1", "d", "NaN", "50"), "temperature_c_out_of_range"),
    (GOOD % ("e1", "d", "30.1", "50"), "temperature_c_out_of_range"),
    (GOOD % ("e1", "d", "-20", "50"), None),
    (GOOD % ("e1", "d", "30", "0"), None),
    (GOOD.replace("false", "null") % ("e1", "d", "5.0", "50"), "missing_door_open"),
    (GOOD % ("e1", "d", "5.0", "null"), "missing_battery_pct"),
    (GOOD % ("e1", "d", "5.0", "101"), "battery_pct_out_of_range"),
    (GOOD % ("e1", "d", "5.0", "-1"), "battery_pct_out_of_range"),
    ('{"event_id":7,"device_id":"d","event_time":"2030-06-03 10:00:00","temperature_c":5,'
     '"door_open":true,"battery_pct":9,"extra":{"nested":[1,2]}}', None),
    ((GOOD[:-1] % ("e1", "d", "5.0", "50")).encode() + b',"replay_label":"late\xe9"}', None),
]


def test_rules_in_priority_order(spark):
    assert reasons(spark, [c for c, _ in CASES]) == [r for _, r in CASES]


def test_event_time_formats(spark):
    times = ["2030-06-03T10:00:00Z", "2030-06-03T10:00:00.5Z", "2030-06-03T12:00:00+02:00",
             "2030-06-03 10:00:00", "2030-06-03", "2030-13-03T10:00:00Z", "03/06/2030 10:00"]
    payloads = [GOOD.replace("2030-06-03T10:00:00Z", t) % ("e", "d", "5", "5") for t in times]
    got = [r["event_ts"] for r in ingest.classify_messages(messages(spark, payloads)).orderBy("offset").collect()]
    utc = [g if g is None else g.replace(tzinfo=None) for g in got]
    assert utc == [dt.datetime(2030, 6, 3, 10), dt.datetime(2030, 6, 3, 10, 0, 0, 500000),
                   dt.datetime(2030, 6, 3, 10), dt.datetime(2030, 6, 3, 10), dt.datetime(2030, 6, 3),
                   None, None]


def test_matches_row_by_row_classification_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = {(r.partition, r.offset): (r.invalid_reason, r.event_ts, r.raw_payload)
           for r in telemetry.classify_messages(spark, odd).collect()}
    table = pq.read_table(os.path.join(odd, "sensor_messages.parquet")).to_pylist()
    keys = {(r["partition"], r["offset"]) for r in table}
    assert len(got) == len(keys)
    for row in table:
        raw = None if row["value"] is None else row["value"].decode("utf-8", errors="replace")
        reason, ts, _ = classify(raw)
        g = got[(row["partition"], row["offset"])]
        assert g[2] == raw
        assert g[0] == reason, raw
        if reason is None:
            assert g[1].replace(tzinfo=None) == ts


def test_dedup_keeps_earliest_arrival_and_never_dedups_rejects(spark):
    payloads = [GOOD % ("e1", "d", "4.0", "50"), GOOD % ("e1", "d", "9.5", "50"),
                GOOD % ("e2", "d", "NaN", "50"), GOOD % ("e2", "d", "NaN", "50")]
    classified = ingest.classify_messages(messages(spark, payloads))
    valid, invalid = ingest.split_valid(classified)
    kept = ingest.deduplicate_events(valid).collect()
    assert [(r["event_id"], r["temperature_c"]) for r in kept] == [("e1", 4.0)]
    assert invalid.count() == 2


def registry(spark, rows):
    return spark.createDataFrame(rows, schemas.LOOKUP)


def test_registry_rejects_ambiguous_ids(spark):
    rows = [("A", "F1", "Fac", None, None, 2.0, 8.0, None), ("A", "F1", "Fac", None, None, 2.0, 8.0, None),
            ("B", "F1", "Fac", "x", "y", 2.0, 8.0, "fridge"), ("B", "F1", "Fac ", "x", "y", 2.0, 9.0, "fridge"),
            ("b", "F2", "Other", None, None, None, 8.0, "FRIDGE")]
    out = {(r["device_id"], r["max_temp_c"]): r["status"]
           for r in ingest.load_device_registry(registry(spark, rows)).collect()}
    assert out == {("A", 8.0): "loaded", ("B", 8.0): "rejected_repeated_key",
                   ("B", 9.0): "rejected_repeated_key", ("b", 8.0): "loaded"}
    assert ingest.device_lookup(registry(spark, rows)).count() == 2


def test_breach_limits_and_unknown_devices(spark):
    lookup = registry(spark, [("d", "F1", "Fac", None, None, 2.0, 8.0, None),
                              ("n", "F1", "Fac", None, None, None, 8.0, None)])
    payloads = [GOOD % ("a", "d", "2.0", "5"), GOOD % ("b", "d", "8.0", "5"), GOOD % ("c", "d", "1.9", "5"),
                GOOD % ("e", "d", "8.1", "5"), GOOD % ("f", "n", "-5", "5"), GOOD % ("g", "n", "9", "5"),
                GOOD % ("h", " d", "5", "5"), GOOD % ("h2", "D", "5", "5")]
    classified = ingest.classify_messages(messages(spark, payloads))
    dedup = ingest.deduplicate_events(ingest.split_valid(classified)[0])
    processed = {r["event_id"]: r["breach_status"] for r in ingest.processed_events(dedup, lookup).collect()}
    assert processed == {"a": "safe", "b": "safe", "c": "breach", "e": "breach", "f": "safe", "g": "breach"}
    q = ingest.quarantine_records(classified, dedup, lookup)
    assert q.columns == schemas.QUARANTINE_COLUMNS
    assert sorted(r["event_id"] for r in q.collect()) == ["h", "h2"]


def test_message_accounting_law(spark, tiny):
    classified = telemetry.classify_messages(spark, tiny)
    valid, _ = ingest.split_valid(classified)
    removed = valid.count() - ingest.deduplicate_events(valid).count()
    processed = telemetry.processed_events(spark, tiny).count()
    quarantined = telemetry.quarantine_records(spark, tiny).count()
    assert classified.count() == processed + quarantined + removed


def test_clock_skew_flags_future_readings_only(spark):
    future = GOOD.replace("2030-06-03T10:00:00Z", "2030-06-03T10:10:00Z")
    payloads = [future % ("a", "d", "5", "5"), GOOD % ("b", "d", "5", "5")]
    out = ingest.clock_skew(ingest.classify_messages(messages(spark, payloads))).collect()
    assert [(r["event_id"], r["skew_seconds"]) for r in out] == [("a", 600.0)]


@pytest.mark.parametrize("column", ["event_date"])
def test_quarantine_dates_corrupt_rows_by_ingest_time(spark, column):
    payloads = [GOOD.replace("2030-06-03T10:00:00Z", "2030-06-01T10:00:00Z") % ("a", "d", "NaN", "5"),
                (GOOD.replace("2030-06-03T10:00:00Z", "2030-06-01T10:00:00Z") % ("b", "d", "5", "5")) + "}"]
    classified = ingest.classify_messages(messages(spark, payloads))
    lookup = registry(spark, [("d", "F1", "Fac", None, None, 2.0, 8.0, None)])
    q = ingest.quarantine_records(classified, ingest.deduplicate_events(ingest.split_valid(classified)[0]), lookup)
    dates = {r["invalid_reason"]: r[column] for r in q.collect()}
    assert dates == {"temperature_c_out_of_range": dt.date(2030, 6, 1), "corrupt_json": dt.date(2030, 6, 3)}
    assert q.select(F.col(column)).schema[0].dataType.simpleString() == "date"


def test_distinct_records(spark):
    t = dt.datetime(2030, 6, 3, 10, tzinfo=dt.timezone.utc)
    rows = [(p, o, t, b"v%d" % o) for p in range(4) for o in range(50)]
    rows += [(0, 3, t, b"v3"), (0, 3, t, b"v3"), (2, 7, t, b"v7")]
    out = ingest.distinct_records(spark.createDataFrame(rows, schemas.MESSAGES).repartition(16))
    assert sorted((r.partition, r.offset) for r in out.collect()) == [(p, o) for p in range(4) for o in range(50)]


MEMBERS = {"event_id": '"a"', "device_id": '"D"', "event_time": '"2030-06-03T10:00:00Z"', "temperature_c": "4",
        "door_open": "false", "battery_pct": "50"}


@pytest.mark.parametrize("changes, reason", [
    ({}, None), ({"event_id": "true"}, "corrupt_json"), ({"event_id": "7"}, None),
    ({"event_id": '{"x":1}'}, "corrupt_json"), ({"device_id": "[1]"}, "corrupt_json"),
    ({"temperature_c": '"NaN"'}, "corrupt_json"), ({"temperature_c": '"Infinity"'}, "corrupt_json"),
    ({"event_id": "null"}, "missing_event_id"), ({"temperature_c": "null"}, "missing_temperature_c"),
    ({"note": r'"a \"event_id\": 5 inside a text"'}, None), ({"extra": '{"event_id":5}'}, None)])
def test_members_need_their_json_type(spark, changes, reason):
    text = "{" + ", ".join(f'"{k}" : {v}' for k, v in {**MEMBERS, **changes}.items()) + "}"
    row = ingest.classify_payload(spark.createDataFrame([(text,)], "line string"), "line").first()
    assert row.invalid_reason == reason


def test_reports_parse_once_and_shuffle_no_raw_text(spark, tiny):
    from coldtrail.plans import reports
    plan = reports.breach_windows(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(event_id,StringType") == 1
    assert plan.count("from_json") == 4              # the others read suspicious payloads again, each once
    assert not any("raw_payload" in line for line in plan.splitlines() if "min_by" in line)
