"""Physical-plan properties the jobs rely on at scale."""

import os
import tempfile

from coldtrail.plans import health, reports, telemetry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_is_broadcast_and_core_chain_has_no_python(spark, tiny):
    p = plan(telemetry.processed_events(spark, tiny))
    assert "BroadcastHashJoin" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_latest_state_is_an_aggregate_not_a_window(spark, tiny):
    p = plan(reports.latest_device_state(spark, tiny))
    assert "Window" not in p and "max_by" in p


def scans(df) -> list[str]:
    return [line for line in plan(df).split("\n") if "FileScan" in line]


def test_offsets_scan_reads_no_payload(spark, tiny):
    (scan,) = scans(health.partition_offsets(spark, tiny))
    assert "ReadSchema: struct<partition:int,offset:bigint,timestamp:timestamp>" in scan
