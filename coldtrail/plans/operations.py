"""Analytics of the stream job's own runs: metric samples, logs and archive listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import monitoring, runs
from coldtrail.session import new_work_dir
from coldtrail.sinks.archive import write_run_reports
from coldtrail.sources.tables import read_table


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log_lines")


def evaluation_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "evaluation_runs")


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_listing")


def counter_increase(spark: SparkSession, root: str) -> DataFrame:
    """Per counter series and minute: the increase, allowing for resets."""
    return monitoring.counter_increase(samples(spark, root))


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Pending and firing samples of the latency and consumer-lag alert rules."""
    return monitoring.sustained_alerts(samples(spark, root))


def absence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Periods over 30 s in which a stream process stopped reporting its batch id."""
    return monitoring.absence_alerts(samples(spark, root))


def alert_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per series and rule: times the alert started firing, and whether it fires at the end."""
    return monitoring.alert_transitions(samples(spark, root))


def dashboard_quality_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per run: dashboard invalid, deduplication and breach percentages."""
    return monitoring.dashboard_quality_rates(samples(spark, root))


def range_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per run and stream instance: mean latency gauges, peak throughput and lag."""
    return monitoring.range_kpis(samples(spark, root))


def sla_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run and 15-second instant: worst gauges, traffic light and mode."""
    return monitoring.sla_status(samples(spark, root))


def cost_per_gb(spark: SparkSession, root: str) -> DataFrame:
    """Per run: replay cost and cost per gigabyte sent."""
    return monitoring.cost_per_gb(samples(spark, root))


def run_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Per run and stream instance: the first scrape with settled counters."""
    return monitoring.run_settlement(samples(spark, root))


def recovery_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How fast each pipeline's processes recover after a kill."""
    return monitoring.recovery_comparison(samples(spark, root), read_table(spark, root, "evaluation_runs"))


def parse_batch_logs(spark: SparkSession, root: str) -> DataFrame:
    """Batch summaries parsed from stream logs."""
    return runs.parse_batch_logs(log_lines(spark, root))


def parse_producer_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per run: input events, duration and send rate from the producer log."""
    return runs.parse_producer_logs(log_lines(spark, root))


def parse_metric_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per run and role: the final metrics scrape as columns."""
    return runs.parse_metric_snapshots(log_lines(spark, root))


def run_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per run and role: batch-log totals and latencies."""
    return runs.run_rollup(runs.parse_batch_logs(log_lines(spark, root)))


def merge_hot_cold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """For split runs: hot latency and throughput merged into the cold record."""
    return runs.merge_hot_cold_metrics(runs.parse_metric_snapshots(log_lines(spark, root)),
                                       evaluation_runs(spark, root))


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per run: data files in each archive."""
    return runs.archive_inventory(listing(spark, root))


def evaluation_run_report(spark: SparkSession, root: str) -> DataFrame:
    """One report row per evaluation run with logs, stored per run and read back."""
    report, path = run_reports(spark, root), new_work_dir(spark, "run-reports")
    write_run_reports(report, path)
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report rows themselves, for jobs that go on from them."""
    return runs.run_report(evaluation_runs(spark, root), log_lines(spark, root), listing(spark, root))


def run_quality_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per run: invalid, deduplicated and processed shares of the input."""
    return runs.run_quality_rates(run_reports(spark, root))


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline and scenario: trial statistics and split-over-baseline improvement."""
    return runs.compare_runs(run_reports(spark, root), evaluation_runs(spark, root))
