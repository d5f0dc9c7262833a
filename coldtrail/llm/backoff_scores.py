"""Score documents with a language model of the rest of the corpus.

The model is a table of n-gram counts with stupid backoff: a word after its context scores
``count(context + word) / count(context)``; where the n-gram is not seen, the context loses
its first word and the score is multiplied by ``BACKOFF``.  A document's own occurrences
are taken out of all counts, otherwise every n-gram of it would be known.

Counts of all documents are gathered by key range, joined back to the n-grams of each
block of documents (see ``blocks``) and summed per document.  Single words and pairs are
counted first.  A longer n-gram can only occur in another document if both n-grams inside it
that are one word shorter do, so all others are left out of the next count.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from coldtrail.llm.blocks import ELSEWHERE, ask, distinct, in_blocks, in_order, replies_of, tell
from coldtrail.llm.hashing import combine, scatter

BACKOFF = 0.4
TOTAL = np.uint64(1)  # the key under which the number of words is counted


class _Digests(dict):
    def __missing__(self, word):
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _grams(table: pa.Table, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of words of each text, and for n = 1, 2, ... the key of the n-gram that ends
    at each word of the block; 0 where a text has too few words before it."""
    digests, sizes, words = _Digests(), [], []
    for text in table["text"].to_pylist():
        found = (text or "").lower().split()
        sizes.append(len(found))
        words.append(np.fromiter(map(digests.__getitem__, found), np.uint64, len(found)))
    words = np.concatenate([np.empty(0, np.uint64), *words])
    sizes = np.array(sizes, np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [scatter(words)]
    for n in range(2, order + 1):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = combine(grams[-1][:-1], words[1:])
        longer[place < n - 1] = 0
        grams.append(longer)
    return sizes, grams


def _asked(grams: list[np.ndarray], seen: list[np.ndarray], turn: int) -> list[np.ndarray]:
    """The n-grams that are counted in a turn; 0 where one cannot occur in another document."""
    if turn == 0:
        return grams[:2]
    known = seen[-1] > 0
    known[1:] &= known[:-1].copy()
    return [np.where(known, grams[turn + 1], np.uint64(0))]


def _counted(sizes: np.ndarray, grams: list[np.ndarray]):
    keys = np.concatenate(grams)
    (values, counts), _ = distinct(np.append(keys[keys != 0], TOTAL))
    counts[np.searchsorted(values, TOTAL)] += sizes.sum() - 1
    return values, counts


def _outside(sizes: np.ndarray, grams: list[np.ndarray], told: pa.Table | None, turns: int):
    """What the replies of the first turns tell about each word: the number of words outside its
    document, and for n = 1, 2, ... how often its n-gram occurs there."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    words, seen = None, []
    for turn in range(turns):
        asked = _asked(grams, seen, turn)
        values, counts = _counted(sizes, asked)
        counts = counts + replies_of(told, turn)[0]
        if turn == 0:
            words = counts[np.searchsorted(values, TOTAL)] - sizes[doc]
        for keys in asked:
            at = np.searchsorted(values, keys)
            _, own, times = np.unique(doc * len(values) + at, return_inverse=True, return_counts=True)
            seen.append(np.where(keys == 0, 0, counts[at] - times[own]))
    return words, seen


def _question(table: pa.Table, told: pa.Table | None = None, *, order: int, turn: int):
    sizes, grams = _grams(in_order(table, "doc_id", "text"), order)
    return _counted(sizes, _asked(grams, _outside(sizes, grams, told, turn)[1], turn))


def _scored(table: pa.Table, told: pa.Table, order: int, turns: int) -> pa.Table:
    table = in_order(table, "doc_id", "text")
    sizes, grams = _grams(table, order)
    words, seen = _outside(sizes, grams, told, turns)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # A word found nowhere else scores as if it had been seen once.
    score = np.maximum(seen[0], 1) / np.maximum(words, 1)
    for n in range(2, order + 1):
        context = np.concatenate(([0], seen[n - 2][:-1]))[:len(score)]
        known = (seen[n - 1] > 0) & (context > 0)
        score = np.where(known, seen[n - 1] / np.maximum(context, 1), BACKOFF * score)
    total = np.bincount(doc, weights=np.log10(score), minlength=len(sizes))
    return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(sizes, pa.int64()),
                     "log10_score": pa.array(total, pa.float64()),
                     "log10_per_word": pa.array(total / np.maximum(sizes, 1), pa.float64(), mask=sizes == 0)})


def backoff_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """Per document: ``doc_id, n_words, log10_score`` (sum over its words) and
    ``log10_per_word``.

    A word is read after up to ``order - 1`` words of context.  ``docs`` has ``doc_id`` and
    ``text``; words are lower-case and separated by white space.
    A text without words (also a null text) scores 0 with a null mean; the first words of a
    text have shorter contexts; an empty table gives no rows.
    """
    docs, blocks = in_blocks(docs.select("doc_id", "text"), "doc_id", "text")
    turns = max(order - 1, 1)
    replies = ask(docs, blocks, partial(_question, order=min(order, 2), turn=0), wanted=(ELSEWHERE,))
    for turn in range(1, turns):
        replies = replies.union(ask(docs, blocks, partial(_question, order=turn + 2, turn=turn), replies, turn,
                                    (ELSEWHERE,)))
    return tell(docs, replies, partial(_scored, order=order, turns=turns),
                "doc_id long, n_words long, log10_score double, log10_per_word double")
