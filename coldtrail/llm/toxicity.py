"""Detect toxic documents with a chain of linear classifiers.

Each category is predicted by a logistic regression on the words of a text.  The categories
are chained: a later model also reads the probabilities of the earlier categories.  For
training, those come from models that have not seen the document (out-of-fold), as they
will for new documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_ROWS = 20_000    # most labelled documents that a chain is fitted on
MAX_WORDS = 4_096       # most words that serve as features
MIN_DOCS = 5            # a feature occurs in so many documents of the sample at least
MIN_WORTH = 4           # standard errors by which a feature's documents differ from the others
FOLDS = 3
WORD = r"[^\p{L}\p{N}]+"


def words_of(text):
    """Distinct lower-case words (letters and digits) of a text column."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD)), "")


@dataclass(frozen=True)
class Chain:
    """Fitted models: per category a bias, a weight for each word and one for each earlier category."""
    categories: tuple[str, ...]
    places: dict[str, int]
    models: tuple[tuple[float, np.ndarray, np.ndarray], ...]
    threshold: float

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        """A row per text (places of its words) and a column per category."""
        earlier = np.empty((len(rows), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, _predict(model, _Rows(rows), earlier)])
        return earlier


class _Rows:
    """Sparse 0/1 feature rows."""

    def __init__(self, rows: list[np.ndarray]):
        self.rows = rows
        self.owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.places = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights=weights[self.places], minlength=len(self.rows))

    def transposed_times(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.places, weights=values[self.owner], minlength=size)


def _predict(model, rows: _Rows, earlier: np.ndarray) -> np.ndarray:
    bias, weights, chained = model
    return 1 / (1 + np.exp(-np.clip(bias + rows.times(weights) + earlier @ chained, -30, 30)))


def _fit(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, size: int, steps: int = 300):
    """Logistic regression with a small quadratic penalty, by Adam's gradient steps."""
    data, chained = _Rows(rows), earlier.shape[1]
    theta = np.zeros(1 + size + chained)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        model = theta[0], theta[1:1 + size], theta[1 + size:]
        error = (_predict(model, data, earlier) - labels) / max(len(labels), 1)
        slope = np.concatenate(([error.sum()], data.transposed_times(error, size), earlier.T @ error))
        slope[1:] += 1e-5 * theta[1:]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return theta[0], theta[1:1 + size], theta[1 + size:]


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap between scores at which precision and recall are best together (F1).

    At least half of what it rejects must be positive; where no score tells that much, nothing is rejected.
    """
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    rejected = np.arange(1, len(hits) + 1)
    f1 = 2 * hits / (rejected + max(labels.sum(), 1))
    ends = np.append(np.diff(scores[order]) != 0, True) & (2 * hits >= rejected)
    if not ends.any():
        return 1.0
    at = int(np.where(ends, f1, -1).argmax())
    below = scores[order][at + 1] if at + 1 < len(order) else 0.0
    return float((scores[order][at] + below) / 2)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> Chain:
    """Fit a chain on documents with labels (0 or 1) for each category, in this order.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and a column per category; rows
    with a null label are left out.  At most ``SAMPLE_ROWS`` labelled documents are used,
    picked by a hash of their id; the words are counted by Spark, and only feature numbers
    of the sample reach the driver.  Without labelled documents every probability is 0.5
    and nothing is called toxic.
    """
    named = [F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)]
    sample = (labels.dropna(subset=["doc_id", *categories]).select(F.col("doc_id").alias("_id"), *named)
              .orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS))
    sampled = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
               .select("doc_id", *[f"label_{i}" for i in range(len(categories))], words_of(F.col("text")).alias("words")))
    names = [f"label_{i}" for i in range(len(categories))]
    totals = sampled.agg(F.count("*"), *[F.sum(n) for n in names]).first()
    size, positive = totals[0], [t or 0 for t in totals[1:]]
    # A word's worth for a category: how far its share of positive documents is from the
    # category's own share, in standard errors.
    worth = [F.abs(F.sum(n) - F.count("*") * (p / max(size, 1))) / F.sqrt(F.count("*") * F.lit(
        max(p * (size - p) / max(size, 1) ** 2, 1e-9))) for n, p in zip(names, positive)]
    chosen = (sampled.select(*names, F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("docs"), F.greatest(*worth, F.lit(0.0)).alias("worth"))
              .where((F.col("docs") >= MIN_DOCS) & (F.col("worth") >= MIN_WORTH)).orderBy(F.desc("worth"), "word").limit(MAX_WORDS))
    places = {row.word: i for i, row in enumerate(chosen.collect())}

    def features(batches):
        for batch in batches:
            found = [[places[w] for w in ws if w in places] for ws in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.int32()))],
                                             ["doc_id", *names, "places"])

    table = sampled.mapInArrow(features, T.StructType(
        [T.StructField("doc_id", T.LongType()), *[T.StructField(n, T.IntegerType()) for n in names],
         T.StructField("places", T.ArrayType(T.IntegerType()))])).toArrow().sort_by("doc_id")
    rows = [np.sort(np.array(p, np.int64)) for p in table["places"].to_pylist()]
    fold = np.arange(len(rows)) % FOLDS
    earlier, models = np.empty((len(rows), 0)), []
    for name in names:
        truth = table[name].to_numpy().astype(float)
        unseen = np.full(len(rows), 0.5)
        for k in range(FOLDS):
            rest, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = _fit([rows[i] for i in rest], earlier[rest], truth[rest], len(places))
            unseen[held] = _predict(model, _Rows([rows[i] for i in held]), earlier[held])
        models.append(_fit(rows, earlier, truth, len(places)))
        earlier = np.column_stack([earlier, unseen])
    threshold = _best_threshold(earlier[:, -1], truth) if len(rows) and truth.any() else 1.0
    return Chain(tuple(categories), places, tuple(models), threshold)


def _scored(batches, chain):
    for batch in batches:
        found = [np.array([chain.places[w] for w in ws if w in chain.places], np.int64)
                 for ws in batch.column(batch.num_columns - 1).to_pylist()]
        scores = chain.probabilities(found)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *[pa.array(scores[:, i]) for i in range(scores.shape[1])],
             pa.array(scores[:, -1] > chain.threshold)],
            [*batch.schema.names[:-1], *[f"p_{c}" for c in chain.categories], "rejected"])


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``p_<category>`` for each category of the chain and ``rejected``: whether
    the last category's probability is over the chain's threshold.

    All rows and columns stay (columns with the new names are replaced); a null or empty
    text has no words and gets the models' bias.
    """
    new = [*[f"p_{c}" for c in chain.categories], "rejected"]
    docs = docs.drop(*new, "_words")
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in docs.schema],
                           *[T.StructField(n, T.DoubleType()) for n in new[:-1]], T.StructField("rejected", T.BooleanType())])
    return docs.withColumn("_words", words_of(F.col("text"))).mapInArrow(partial(_scored, chain=chain), schema)
