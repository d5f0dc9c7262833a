import datetime as dt

from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.operators import reports
from coldtrail.plans import reports as report_plans
from coldtrail.plans import telemetry

D = dt.date(2030, 6, 3)


def processed(spark, rows):
    """Processed readings made up for the test: (device, facility, temperature, status, time)."""
    data = [(D, f, f + " name", "dist", "st", "fridge", d, t, s, ts) for d, f, t, s, ts in rows]
    return spark.createDataFrame(
        data, "event_date date, facility_id string, facility_name string, district string, "
              "state string, storage_type string, device_id string, temperature_c double, "
              "breach_status string, event_ts timestamp")


def at(minute, second=0):
    return dt.datetime(2030, 6, 3, 10, minute, second)


def test_facility_day_counts_and_rate(spark):
    df = processed(spark, [("d1", "F", 4.0, "safe", at(0)), ("d2", "F", 9.2, "breach", at(1))])
    (r,) = reports.daily_facility_compliance(df).collect()
    assert (r.total_processed_events, r.safe_events, r.breach_events, r.breach_rate_pct,
            r.unique_devices_seen) == (2, 1, 1, 50.0, 2)
    assert reports.daily_facility_compliance(df).columns == [
        "event_date", "facility_id", "facility_name", "total_processed_events", "safe_events",
        "breach_events", "breach_rate_pct", "avg_temperature_c", "min_temperature_c",
        "max_temperature_c", "unique_devices_seen"]


def test_rate_rounds_half_to_even(spark):
    rows = [("d1", "F", 9.0, "breach", at(0))] + [("d1", "F", 4.0, "safe", at(0, i)) for i in range(1, 32)]
    (r,) = reports.daily_facility_compliance(processed(spark, rows)).collect()
    assert r.breach_rate_pct == 3.12


def test_device_day(spark):
    df = processed(spark, [("d1", "F", 4.0, "safe", at(0)), ("d1", "F", 8.5, "breach", at(1))])
    (r,) = reports.daily_device_compliance(df).collect()
    assert (r.breach_events, r.breach_rate_pct, r.device_id) == (1, 50.0, "d1")


def test_breach_window_keeps_rate_as_fraction(spark):
    df = processed(spark, [("d1", "F", 4.0, "safe", at(0)), ("d1", "F", 9.0, "breach", at(1)),
                           ("d2", "F", 9.5, "breach", at(3))])
    (r,) = reports.breach_windows(df).collect()
    assert (r.total_records, r.breach_records) == (3, 2)
    assert abs(r.breach_rate - 2 / 3) < 1e-12
    assert r.window.start == at(0) and r.window.end == at(5)


def rejects(spark, rows):
    return spark.createDataFrame(rows, schemas.REJECT_REPORT_INPUT)


def windows(spark, rows):
    return spark.createDataFrame(rows, schemas.WINDOW_REPORT_INPUT)


def audit(spark, r, w):
    out = reports.daily_audit(reports.invalid_reason_breakdown(rejects(spark, r)),
                              reports.breach_audit(windows(spark, w)))
    return [tuple(row) for row in out.orderBy("event_date").collect()]


def test_audit_buckets_and_window_counts(spark):
    got = audit(spark, [("2030-06-03", "unknown_device"), ("2030-06-03", "missing_fields")],
                [("2030-06-03", "fac-1", "dev-1"), ("2030-06-03", "fac-1", "dev-1"),
                 ("2030-06-03", "fac-2", "dev-2")])
    assert got == [("2030-06-03", 2, 1, 0, 1, 3, 2, 1)]


def test_audit_other_reasons_only_in_total(spark):
    got = audit(spark, [("2030-06-03", "unknown_device"), ("2030-06-03", "sensor_desync"),
                        ("2030-06-03", "corrupt_json"), ("2030-06-03", "missing_door_open")], [])
    assert got == [("2030-06-03", 4, 1, 1, 1, 0, 0, 0)]


def test_audit_zero_fills_and_undated_rows(spark):
    assert audit(spark, [], [("2030-06-03", "f", "d")]) == [("2030-06-03", 0, 0, 0, 0, 1, 1, 0)]
    got = audit(spark, [(None, "unknown_device")], [("2030-06-04", "f", "d")])
    assert got == [("", 1, 1, 0, 0, 0, 0, 0), ("2030-06-04", 0, 0, 0, 0, 1, 1, 0)]
    assert audit(spark, [], []) == []


def test_top_k_and_urgent_order(spark):
    rows = []
    for dev, breaches in (("a", 3), ("b", 3), ("c", 1)):
        rows += [(dev, "F" + dev, 9.0, "breach", at(0, i)) for i in range(breaches)]
        rows += [(dev, "F" + dev, 4.0, "safe", at(1, i)) for i in range(4 - breaches)]
    device_daily = reports.daily_device_compliance(processed(spark, rows))
    top = [r.device_id for r in reports.top_breaching_devices(device_daily, k=2).collect()]
    assert top == ["a", "b"]
    urgent = reports.urgent_facilities(reports.daily_facility_compliance(processed(spark, rows)))
    assert [(r.facility_id, r.breach_rate_pct) for r in urgent.collect()] == [
        ("Fa", 75.0), ("Fb", 75.0), ("Fc", 25.0)]


def test_report_laws_on_dataset(spark, tiny):
    facility = report_plans.daily_facility_compliance(spark, tiny)
    device = report_plans.daily_device_compliance(spark, tiny)
    assert facility.filter(F.col("safe_events") + F.col("breach_events") != F.col("total_processed_events")).count() == 0
    total = facility.agg(F.sum("total_processed_events")).first()[0]
    assert total == telemetry.processed_events(spark, tiny).count()
    keys = ["event_date", "facility_id", "facility_name"]
    per_facility = device.groupBy(*keys).agg(F.sum("total_processed_events").alias("n"))
    joined = facility.join(per_facility, keys, "full")
    assert joined.filter(~F.col("n").eqNullSafe(F.col("total_processed_events"))).count() == 0
    top = report_plans.facility_overview(spark, tiny).collect()
    assert len(top) == 20
    rates = [r.breach_rate_pct for r in top]
    assert rates == sorted(rates, reverse=True)


def test_breach_episodes_against_a_walk(spark, tiny):
    rows = [("d1", "F", 4.0, "safe", at(0)), ("d1", "F", 9.0, "breach", at(1)), ("d1", "F", 9.5, "breach", at(2)),
            ("d1", "F", 5.0, "safe", at(3)), ("d1", "F", 1.0, "breach", at(4)), ("d2", "F", 9.0, "breach", at(0))]
    df = processed(spark, rows).withColumn("kafka_ingest_ts", F.col("event_ts")).withColumn(
        "offset", F.lit(0).cast("long")).withColumn("partition", F.lit(0))
    got = sorted((r.device_id, r.episode, r.breach_readings, r.excursion_seconds, r.open, r.max_temperature_c)
                 for r in reports.breach_episodes(df).collect())
    assert got == [("d1", 1, 2, 120.0, False, 9.5), ("d1", 2, 1, 0.0, True, 1.0), ("d2", 1, 1, 0.0, True, 9.0)]

    events = telemetry.processed_events(spark, tiny)
    ordered = sorted(events.select("device_id", "event_ts", "kafka_ingest_ts", "offset", "partition",
                                   "breach_status").collect(),
                     key=lambda r: (r.device_id, r.event_ts, r.kafka_ingest_ts, r.offset, r.partition))
    expected, prev = {}, {}
    for r in ordered:
        breach = r.breach_status == "breach"
        if breach and not prev.get(r.device_id, False):
            expected[r.device_id] = expected.get(r.device_id, 0) + 1
        prev[r.device_id] = breach
    counts = {r.device_id: r["n"] for r in reports.breach_episodes(events).groupBy("device_id")
              .agg(F.max("episode").alias("n")).collect()}
    assert counts == expected


def test_percentage_ties_round_to_even_on_the_exact_value(spark):
    from coldtrail.functions.numeric import pct_half_even
    row = spark.sql("select 23 n, 160 d").select(pct_half_even(F.col("n"), F.col("d")).alias("p")).first()
    assert row.p == 14.38


def test_coverage_tells_silence_from_compliance(spark):
    # Readings made up for the test: facility F has two devices, G's only one is silent.
    at = lambda day, hour, minute=0: dt.datetime(2030, 6, day, hour, minute, tzinfo=dt.timezone.utc)
    readings = [("a", "F", at(3, 0)), ("a", "F", at(3, 0, 59)), ("a", "F", at(3, 23)), ("b", "F", at(4, 5)), ("a", "F", at(9, 1))]
    processed = spark.createDataFrame([(d, f, t, t.date()) for d, f, t in readings],
                                      "device_id string, facility_id string, event_ts timestamp, event_date date")
    lookup = spark.createDataFrame([("a", "F"), ("b", "F"), ("c", "G")], "device_id string, facility_id string")
    got = reports.monitoring_coverage(processed, lookup, dt.date(2030, 6, 3), dt.date(2030, 6, 4))
    assert sorted((r.event_date.day, *tuple(r)[1:]) for r in got.collect()) == [
        (3, "F", 2, 1, 2, 4.17), (3, "G", 1, 1, 0, 0.0), (4, "F", 2, 1, 1, 2.08), (4, "G", 1, 1, 0, 0.0)]
