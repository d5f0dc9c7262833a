"""Spark session settings the operators rely on."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC wall clock (dates and text timestamps are UTC),
# adaptive execution for runtime re-planning, skew splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Stream state grows with the ids seen: keep it on local disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All stores of an executor share one limit on their buffers, however many partitions it holds.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def build_session(master: str | None = None, app_name: str = "coldtrail",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Event dates and text timestamps are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _set_default(spark: SparkSession, key: str) -> None:
    if key not in spark.conf.getAll:
        spark.conf.set(key, DEFAULT_CONF[key])


def split_busy_devices(spark: SparkSession) -> None:
    """Let Spark split a join's partition that one key fills, also where an aggregate by that key follows.

    A single device may send a tenth of all readings; joined with its registry row, they would
    all be read, sorted and held by one task.
    """
    _set_default(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin")


def keep_stream_state_on_disk(spark: SparkSession) -> None:
    """Queries started from now on keep their state on local disk, with bounded buffers, unless the
    session names another store; on the heap, every event id ever seen would take memory."""
    for key in DEFAULT_CONF:
        if key.startswith("spark.sql.streaming.stateStore."):
            _set_default(spark, key)


@contextmanager
def adaptive_batch(batch: DataFrame):
    """Plan the queries on a micro-batch adaptively, as other queries are.

    A stream's own session turns that off, because the stateful part of its plan must keep its
    partitions; inside ``foreachBatch`` that part is planned already.
    """
    conf, key = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        yield
    finally:
        conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Streaming checkpoints, archives and lineage cuts live below it, because executors
    can be lost at any time and only shared storage survives that.  A session whose
    executors run inside the driver process gets a temporary folder if none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return os.path.join(shared_dir(spark), "coldtrail", purpose, uuid.uuid4().hex)


def cut_lineage(df):
    """Materialise ``df`` to the shared checkpoint folder and return the reloaded frame."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "coldtrail", "rdd-checkpoints"))
    return df.checkpoint(eager=True)
