"""Parquet tables of one dataset folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coldtrail.session import split_busy_devices, use_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    split_busy_devices(spark)
    return spark.read.parquet(table_path(root, name))
