"""Mix sources to target weights, exactly and repeatably, with DataFrame functions only.

Every document gets a random key from its id.  Within each source the documents are taken
in the order of their keys until the source's budget of words is used up, after as many
full passes (epochs) as fit.  The running sums are distributed: sums per slice of keys,
added up over a source's slices, plus running sums inside each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.session import cut_lineage

SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_epochs: int = 2) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in order of their names (by code point, null last) weigh ``weights``,
    repeating, and divide ``share`` times the size of all sources.  No target exceeds
    ``max_epochs`` times its source; what is over goes to the others by weight.  In the
    order of size per weight, the capped sources come first; the level per unit of weight
    that fits the rest is the largest one that the next source can take.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = (sources.withColumn("_weight", weight)
               .withColumn("_cap", F.col("source_size") * float(max_epochs))
               .withColumn("_most", F.col("_cap") / F.col("_weight")))
    by_room = Window.orderBy("_most", F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onwards))
    return (sources.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_most"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2,
                seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``doc_id, source, size`` (words), ``source_size``, ``target`` (words to
    take from its source, see ``source_targets``) and ``taken`` (words the mix takes from
    it, repeats counted).

    The last document of a source's budget is taken in part, so the taken words of a source
    are its target to the nearest word.  Columns of ``docs`` named in ``keep`` are added, others ignored; documents
    without a source form one; a null or empty text has size 0 and nothing is taken; an
    empty table gives no rows; rows that share a ``doc_id`` are separate documents.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("_key"),
                                    F.shiftright(key, 64 - SLICE_BITS).alias("_slice"), *keep))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share,
                             max_epochs)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("_source"), F.col("_slice").alias("_part"),
                           F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    plan = (slices.join(targets, F.col("_source").eqNullSafe(F.col("source")))
            .select("_source", "_part", "_before", "source_size", "target"))
    inside = (Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    upto = F.col("_before") + F.col("_upto")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - upto + F.col("size")))
    return (sized.withColumn("_upto", F.sum("size").over(inside))
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_part")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (epochs * F.col("size") + partly).cast("long").alias("taken"), *keep))
