"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with the same
columns; the last one adds how many words the mix takes from each document.  Between
stages the documents are written to shared storage, so that a lost executor repeats at most
one stage's work.

All stages need ``doc_id`` and ``text``; the last one also needs ``source``.  Other columns pass unchanged, whatever
their names.  Texts are read whole, however long they are, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm.chunk_dedup import drop_repeated_chunks
from coldtrail.llm.decontamination import find_benchmark_items
from coldtrail.llm.jobs import TOXICITY_CHAIN
from coldtrail.llm.mixing import mix_sources
from coldtrail.llm.simhash import near_duplicates
from coldtrail.llm.toxicity import fit_chain, score_toxicity
from coldtrail.session import new_work_dir
from coldtrail.sources.tables import read_table


def _renamed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with neutral names for all columns but those ``used``, so that no operator's columns clash with them."""
    return docs.toDF(*[c if c in used else f"column_{i}" for i, c in enumerate(docs.columns)])


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    apart = _renamed(docs, "doc_id")
    return apart.join(ids, "doc_id", "left_anti").select(apart.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity chain does not reject.

    A null or empty text has no words that speak against it and stays; equal texts share one fate.
    """
    apart = _renamed(docs, "doc_id", "text")
    chain = fit_chain(apart, read_table(spark, root, "labels"), TOXICITY_CHAIN)
    return score_toxicity(apart, chain).where(~F.col("rejected")).select(apart.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Null, empty and blank texts are copies of each other.  Rows that share a ``doc_id`` go or stay together.
    """
    copies = near_duplicates(docs.select("doc_id", "text"), shingle=3, max_bits=2).where("doc_id <> component_id").select("doc_id")
    return _without(docs, copies)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, each repeated passage left in one of them only.

    A null text stays null; a text that repeats as a whole becomes empty.  ``n_chars``, if there is one, is brought
    up to date.
    """
    apart = _renamed(docs, "doc_id", "text", "n_chars")
    kept = drop_repeated_chunks(apart)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(apart.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item.  Null and empty texts contain none; copies of a leak all go."""
    leaks = find_benchmark_items(docs.select("doc_id", "text"), read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return _without(docs, leaks)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with ``taken``, the words that the training mix takes from each (0: none).

    Nothing is taken from a null or empty text.  Rows that share a ``doc_id`` all show the most that is taken from
    one of them.  If ``docs`` has a column ``taken`` of its own, the new one is called ``taken_by_mix``.
    """
    new = "taken_by_mix" if "taken" in map(str.lower, docs.columns) else "taken"
    taken = mix_sources(docs.select("doc_id", "source", "text")).groupBy("doc_id").agg(F.max("taken").alias("_words"))
    apart = _renamed(docs, "doc_id")
    return apart.join(taken, "doc_id", "left").select(*apart.columns, "_words").toDF(*docs.columns, new)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs, folder = read_table(spark, root, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
