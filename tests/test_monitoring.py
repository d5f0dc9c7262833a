"""Metric reports on small samples made up for the test, with results worked out by hand."""

import datetime as dt
import tempfile

import pytest

from coldtrail.operators import monitoring, runs

T0 = dt.datetime(2030, 6, 3, 10)
NAN = float("nan")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def samples(spark, *rows):
    return spark.createDataFrame([("r", instance, at(s), name, float(value)) for instance, s, name, value in rows],
                                 "run_id string, instance string, ts timestamp, name string, value double")


def test_counter_increase_allows_for_resets_and_repeated_scrapes(spark):
    name = "stream_processed_events_total"
    got = monitoring.counter_increase(samples(spark, *[("stream-0", s, name, v) for s, v in [
        (0, 10), (30, 15), (30, 15), (60, 4), (75, NAN), (90, 9)]])).collect()
    assert {r.bucket_start: r.increase for r in got} == {at(0): 5.0, at(60): 9.0}


def test_absence_is_longer_than_thirty_seconds(spark):
    name = "stream_latest_batch_id"
    got = monitoring.absence_alerts(samples(spark, ("stream-0", 0, name, 1), ("stream-0", 30, name, 2),
                                            ("stream-0", 75, name, 3), ("replay-0", 120, "replay_loaded_events", 1)))
    assert sorted((r.gap_start, r.gap_end, r.gap_seconds, r.fired_at) for r in got.collect()) == [
        (at(30), at(75), 45.0, at(60)), (at(75), at(120), 45.0, at(105))]


def test_dashboard_rates_sum_the_latest_counters_of_all_instances(spark):
    (r,) = monitoring.dashboard_quality_rates(samples(
        spark, ("hot-0", 0, "stream_processed_events_total", 5), ("hot-0", 15, "stream_processed_events_total", 60),
        ("hot-0", 30, "stream_processed_events_total", NAN), ("cold-0", 15, "stream_processed_events_total", 40),
        ("cold-0", 15, "stream_invalid_events_total", 25), ("cold-0", 15, "stream_breach_events_total", 10))).collect()
    assert (r.processed_events, r.invalid_rate_pct, r.deduplication_rate_pct, r.breach_rate_pct) == (100.0, 20.0, 0.0, 10.0)


def test_range_kpis_skip_nan_and_repeated_samples(spark):
    latency, lag = "stream_latest_batch_avg_latency_seconds", "stream_consumer_lag_records"
    (r,) = monitoring.range_kpis(samples(
        spark, ("stream-0", 0, latency, 2), ("stream-0", 0, latency, 2), ("stream-0", 15, latency, 4),
        ("stream-0", 30, latency, NAN), ("stream-0", 0, lag, 7), ("stream-0", 15, lag, 3))).collect()
    assert (r.avg_latency, r.peak_consumer_lag, r.peak_throughput_eps) == (3.0, 7.0, None)


def test_sla_levels_and_modes(spark):
    latency = "stream_latest_batch_avg_latency_seconds"
    got = monitoring.sla_status(samples(
        spark, ("hot-0", 1, latency, 5), ("cold-0", 14, latency, 8), ("hot-0", 15, latency, 4.9),
        ("hot-0", 30, latency, 5), ("hot-0", 45, "stream_consumer_lag_records", 1)))
    assert {r.instant: (r.mode, r.latency_level) for r in got.collect()} == {
        at(0): ("split", "red"), at(15): ("baseline", "green"), at(30): ("baseline", "yellow"), at(45): (None, None)}


def test_cost_of_one_gigabyte(spark):
    (r,) = monitoring.cost_per_gb(samples(spark, ("replay-0", 0, "replay_duration_seconds", 3600),
                                          ("replay-0", 0, "replay_sent_events_total", 5_000_000))).collect()
    assert (r.run_cost_usd, r.cost_per_gb) == (pytest.approx(0.1965), pytest.approx(0.1965))


def test_split_runs_take_latency_from_the_hot_process_even_when_it_has_none(spark):
    lines = spark.createDataFrame([
        ("r", "hot", "metrics", 1, "stream_processed_events_total 5"),
        ("r", "hot", "metrics", 2, "stream_observed_throughput_eps 3.5"),
        ("r", "cold", "metrics", 1, "stream_processed_events_total 7"),
        ("r", "cold", "metrics", 2, "stream_latest_batch_avg_latency_seconds 9"),
    ], "run_id string, role string, kind string, line_no long, line string")
    split = spark.createDataFrame([("r", "split")], "run_id string, pipeline string")
    (r,) = runs.merge_hot_cold_metrics(runs.parse_metric_snapshots(lines), split).collect()
    assert (r.processed_events, r.avg_end_to_end_latency_seconds, r.observed_throughput_eps) == (7, None, 3.5)


REPORT = "run_id string, avg_end_to_end_latency_seconds double, p95_end_to_end_latency_seconds double, throughput_eps double"


def test_split_improvement_over_baseline(spark):
    report = spark.createDataFrame([("a", 4.0, None, 1.0), ("b", 2.0, None, 3.0), ("c", 1.5, 2.0, None)], REPORT)
    trials = spark.createDataFrame([("a", "baseline", "spike"), ("b", "baseline", "spike"), ("c", "split", "spike")],
                                   "run_id string, pipeline string, scenario string")
    got = {r.pipeline: r for r in runs.compare_runs(report, trials).collect()}
    assert (got["baseline"].runs, got["baseline"].mean_avg_latency, got["baseline"].avg_latency_improvement_pct) == (2, 3.0, None)
    assert (got["split"].avg_latency_improvement_pct, got["split"].mean_throughput_eps) == (50.0, None)


def test_recovery_runs_from_the_last_scrape_to_all_queries_active(spark):
    restarts, active, batch = "stream_pod_restart_count", "stream_queries_active", "stream_latest_batch_id"
    got = monitoring.recovery_comparison(samples(
        spark, *[("stream-0", s, restarts, v) for s, v in [(0, 0), (15, 0), (60, 1), (75, 1), (75, 1), (300, 2), (600, 3), (615, NAN)]],
        *[("stream-0", s, active, v) for s, v in [(0, 2), (60, 0), (75, 1), (90, 2), (300, 1), (600, 2)]],
        *[("stream-0", s, batch, v) for s, v in [(0, 7), (20, 7), (60, 0), (120, 8), (310, 9), (600, 10)]],
        ("hot-0", 0, restarts, 4), ("hot-0", 15, restarts, 4), ("replay-0", 0, restarts, 0), ("replay-0", 15, restarts, 1)),
        spark.createDataFrame([("r", "baseline"), ("other", "split")], "run_id string, pipeline string")).collect()
    # Killed after 20 s, ready at 90 s; after 120 s, never ready; after 310 s, ready at 600 s.
    assert list(map(tuple, got)) == [("baseline", "stream-0", 3, 70.0, 290.0, 180.0, 15.0)]
