"""Connected components of a table of links, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a, b`` between numbers: ``node, component``, the smallest node reachable.

    Nodes that are the smallest of their component are left out.  Each round hangs the
    neighbours of every node on its smallest neighbour (first the larger neighbours, then
    the smaller ones) until each component is a star; the number of rounds grows with the
    logarithm of its size.  A node with very many links is a skewed join key, which
    adaptive execution splits; no task gathers a node's links.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct())
    state, before = _state(links), None
    while state != before:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = (both.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(lowest, "high").where("low <> least")
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = cut_lineage(lowest.select("high", F.col("least").alias("low")).union(smaller).distinct())
        before, state = state, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
