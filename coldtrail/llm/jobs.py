"""Corpus jobs over a dataset folder with tables of documents, labels, benchmark items, embeddings and pages.

Each function takes ``(spark, root)`` and works on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm.backoff_scores import backoff_scores
from coldtrail.llm.chunk_dedup import drop_repeated_chunks
from coldtrail.llm.decontamination import find_benchmark_items
from coldtrail.llm.license_scan import scan_licenses
from coldtrail.llm.mixing import mix_sources
from coldtrail.llm.page_text import main_text
from coldtrail.llm.simhash import near_duplicates
from coldtrail.llm.suffix_dedup import repeated_spans
from coldtrail.llm.toxicity import fit_chain, score_toxicity
from coldtrail.llm.whitening import whiten
from coldtrail.sources.tables import read_table

# The labels that the toxicity chain predicts, in order: how well a text is written helps
# to judge the words in it.
TOXICITY_CHAIN = ("quality", "toxic")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def chunk_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier copy keeps."""
    return drop_repeated_chunks(documents(spark, root).select("doc_id", "text"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(documents(spark, root), shingle=3, max_bits=2)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mix_sources(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the number of edits."""
    return find_benchmark_items(documents(spark, root), read_table(spark, root, "benchmark"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probabilities along the label chain, and whether it is rejected."""
    docs = documents(spark, root).select("doc_id", "text")
    chain = fit_chain(docs, read_table(spark, root, "labels"), TOXICITY_CHAIN)
    return score_toxicity(docs, chain).drop("text")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return backoff_scores(documents(spark, root))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in documents."""
    return scan_licenses(documents(spark, root))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes that lie in strings of 400 bytes that occur more than once."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return repeated_spans(documents(spark, root), length=400).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's whitened coordinates on 16 principal components."""
    return whiten(read_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, root, "pages"))
