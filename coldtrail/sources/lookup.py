"""The device lookup (device to facility, with each device's safe temperature range)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrail import schemas


def read_lookup(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read the lookup with its declared schema (CSV with a header, or Parquet)."""
    if fmt == "csv":
        df = spark.read.schema(schemas.LOOKUP).option("header", "true").csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*schemas.LOOKUP_COLUMNS)
