"""Embedding columns as whole-number vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, limit: float, *keep: str) -> DataFrame:
    """``keep`` and ``x = floor(scale * entry)`` of each row's ``embedding``.

    Rows go whose vector is null or empty, holds a null, a non-finite entry or one of ``limit`` or more
    after scaling, or has another length than most.
    """
    size = F.size("embedding")
    scaled = F.transform("embedding", lambda c: c.cast("double") * scale)
    usable = F.forall("x", lambda c: F.coalesce(F.abs(c) < limit, F.lit(False)))       # NaN is greater than any number
    rows = vectors.where(F.col("embedding").isNotNull() & (size > 0)).withColumn("x", scaled).where(usable)
    common = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.where(size == (common.size if common else 0))
            .select(*keep, F.transform("x", lambda c: F.floor(c)).alias("x")))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists have equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
