from coldtrail.operators import monitoring, runs

# Log lines made up for the test.
LINES = [
    ("r1", "stream", "log", 1, "INFO stream processor starting"),
    ("r1", "stream", "log", 2, "2030-06-08 10:16:00 INFO job: Batch 0 summary valid=10 invalid=1 deduplicated=1 breach=2 processed=8 avg_e2e_latency_s=2.5 p95_e2e_latency_s=3.0 p99_e2e_latency_s=3.5"),
    ("r1", "stream", "log", 3, "Batch 1 summary valid=5 invalid=0 deduplicated=0 breach=0 processed=2 avg_e2e_latency_s=1.0 p95_e2e_latency_s=4.125"),
    ("r1", "stream", "log", 4, "Batch 2 summary valid=0 invalid=0 deduplicated=0 breach=0 processed=0 avg_e2e_latency_s=n/a p95_e2e_latency_s=n/a p99_e2e_latency_s=n/a"),
    ("r1", "stream", "log", 5, "Batch x summary valid=? invalid=?"),
    ("r1", "producer", "log", 1, "Loaded 100 events"),
    ("r1", "producer", "log", 2, "Replay complete: 90 events in 10.5s  avg 8.57 eps"),
    ("r1", "producer", "log", 3, "Replay complete: 95 events in 11s  avg 8.6 eps"),
    ("r2", "producer", "log", 1, "Loaded 7 events"),
    ("r1", "stream", "metrics", 1, "# HELP stream_processed_events_total value"),
    ("r1", "stream", "metrics", 2, "stream_processed_events_total 41.9"),
    ("r1", "stream", "metrics", 3, "stream_latest_batch_avg_latency_seconds 2.675"),
    ("r1", "stream", "metrics", 4, 'stream_invalid_events_total{pod="a"} 3'),
    ("r1", "stream", "metrics", 5, "stream_deduplicated_events_total 1e3"),
    ("r1", "stream", "metrics", 6, "  stream_processed_events_total 42  "),
]


def lines(spark):
    return spark.createDataFrame(LINES, "run_id string, role string, kind string, line_no long, line string")


def test_batch_log_lines(spark):
    got = {r.line_no: (r.batch_id, r.processed_count, r.avg_latency_seconds, r.p95_latency_seconds,
                       r.p99_latency_seconds) for r in runs.parse_batch_logs(lines(spark)).collect()}
    assert got == {2: (0, 8, 2.5, 3.0, 3.5), 3: (1, 2, 1.0, 4.125, None), 4: (2, 0, None, None, None)}
    (roll,) = runs.run_rollup(runs.parse_batch_logs(lines(spark))).collect()
    assert (roll.processed_events, roll.invalid_events, roll.avg_end_to_end_latency_seconds,
            roll.p95_end_to_end_latency_seconds, roll.p99_end_to_end_latency_seconds) == (10, 1, 2.2, 4.12, 3.5)


def test_producer_lines(spark):
    got = {r.run_id: (r.input_events, r.duration_seconds, r.throughput_eps)
           for r in runs.parse_producer_logs(lines(spark)).collect()}
    assert got == {"r1": (90, 10.5, 8.57), "r2": (7, None, None)}


def test_metric_snapshot(spark):
    (r,) = runs.parse_metric_snapshots(lines(spark)).collect()
    assert r.processed_events == 42
    assert r.avg_end_to_end_latency_seconds == 2.67
    assert r.invalid_events is None and r.deduplicated_events is None


def test_run_report_sources_and_status(spark):
    evaluation = spark.createDataFrame([("r1", "baseline"), ("r2", "baseline"), ("r3", "split")],
                                       "run_id string, pipeline string")
    listing = spark.createDataFrame(
        [("objstore://b/runs/r1/processed/event_date=2030-06-03/batch_id=1/part-0.parquet", 1, None),
         ("objstore://b/runs/r1/processed/_SUCCESS", 1, None),
         ("objstore://b/runs/r1/_spark_metadata/0", 1, None),
         ("objstore://b/runs/r1/quarantine/batch_id=1/.part-0.json.crc", 1, None)],
        "path string, size_bytes long, modified_at timestamp")
    report = {r.run_id: r for r in runs.run_report(evaluation, lines(spark), listing).collect()}
    assert set(report) == {"r1", "r2"}
    r1 = report["r1"]
    assert (r1.stream_metrics_source, r1.processed_events, r1.avg_end_to_end_latency_seconds) == (
        "metrics_endpoint", 42, 2.2)
    assert (r1.processed_files, r1.quarantine_files, r1.window_files, r1.status) == (1, 0, 0, "completed")
    assert (r1.invalid_rate_pct, r1.processed_rate_pct) == (None, 46.67)
    r2 = report["r2"]
    assert (r2.stream_metrics_source, r2.processed_events, r2.status, r2.input_events) == (
        "unavailable", 0, "completed", 7)


def test_settlement_and_alerts(spark):
    import datetime as dt
    t0 = dt.datetime(2030, 6, 3, 10)
    rows = []
    values = [0, 5, 10, 10, 10, 10]
    for i, v in enumerate(values):
        ts = t0 + dt.timedelta(seconds=15 * i)
        rows.append(("r", "stream-0", ts, "stream_processed_events_total", float(v)))
        rows.append(("r", "stream-0", ts, "stream_latest_batch_avg_latency_seconds", 6.0 if i else 1.0))
    rows.append(("r", "replay-0", t0, "replay_loaded_events", 10.0))
    samples = spark.createDataFrame(rows, "run_id string, instance string, ts timestamp, name string, value double")
    (s,) = monitoring.run_settlement(samples).collect()
    assert (s.settled_at, s.processed_events) == (t0 + dt.timedelta(seconds=45), 10)
    states = [(r.ts, r.state) for r in monitoring.sustained_alerts(samples).orderBy("ts").collect()]
    assert [st for _, st in states] == ["pending"] * 4 + ["firing"]
    (tr,) = monitoring.alert_transitions(samples).collect()
    assert (tr.firing_transitions, tr.firing_at_end) == (1, True)
