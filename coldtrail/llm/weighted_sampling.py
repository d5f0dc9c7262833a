"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its words, weighted by how often they occur.  For each of
``SAMPLES`` hash functions, every term draws two gamma variates and a uniform one from its
hash, which turn its weight into a rank; the term with the lowest rank is the sample.  Two
texts draw the same sample with a probability equal to their generalised Jaccard
similarity (sum of the smaller weights over sum of the larger ones).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from coldtrail.llm.hashing import combine, scatter

SAMPLES = 128
KEPT_TERMS = 1 << 16  # weighted terms whose ranks a task keeps at hand


def _gamma_quantiles() -> np.ndarray:
    """The Gamma(2, 1) distribution's values at the middles of 65,536 equal shares, rounded so
    that all machines have the same."""
    values = np.geomspace(1e-4, 50, 1 << 19)
    shares = -np.expm1(-values) - values * np.exp(-values)
    return np.round(np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), shares, values), 6)


GAMMA = _gamma_quantiles()
LOG_GAMMA = np.round(np.log(GAMMA), 5).astype(np.float32)
PER_GAMMA = (1 / GAMMA).astype(np.float32)
GAMMA = GAMMA.astype(np.float32)
OFFSETS = scatter(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def ranks(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Ranks (logarithms, a row per term and a column per hash function) of weighted terms.

    ``terms`` are 64-bit digests.  A rank stays the same over a range of weights, so that
    equal samples of texts with slightly different weights are equal numbers.
    """
    draws = combine(terms[:, None] ^ OFFSETS[None, :], OFFSETS[None, :])
    draws ^= draws >> np.uint64(32)
    draws = draws.view(np.uint16).reshape(len(terms), SAMPLES, 4)
    step = (draws[:, :, 2] + np.float32(0.5)) * np.float32(-2.0 ** -16)
    # The logarithm of a weight of 1 is 0 and takes no whole step.
    heavy = np.flatnonzero(weights != 1)
    step[heavy] += np.floor(np.log(weights[heavy]).astype(np.float32)[:, None] * PER_GAMMA.take(draws[heavy, :, 0])
                            - step[heavy])
    step += 1
    step *= GAMMA.take(draws[:, :, 0])
    return np.subtract(LOG_GAMMA.take(draws[:, :, 1]), step, out=step)


class _Sampler:
    """Signatures of texts, keeping the ranks of weighted terms that were seen before."""

    def __init__(self):
        self.places: dict[tuple[str, int], int] = {}
        self.ranks = np.empty((KEPT_TERMS, SAMPLES), np.float32)

    def signature(self, text: str | None) -> bytes:
        terms = list(Counter((text or "").lower().split()).items())
        lowest = np.full(SAMPLES, np.inf, np.float32)
        for at in range(0, len(terms), KEPT_TERMS // 2):
            lowest = np.minimum(lowest, self._rows(terms[at:at + KEPT_TERMS // 2]).min(0))
        # 16 bits of each sample are enough to tell samples apart.
        return (scatter(lowest.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(">u2").tobytes()

    def _rows(self, terms: list[tuple[str, int]]) -> np.ndarray:
        new = [t for t in terms if t not in self.places]
        if len(self.places) + len(new) > KEPT_TERMS:
            self.places.clear()
            new = terms
        if new:
            start = len(self.places)
            digests = np.fromiter((xxhash.xxh3_64_intdigest(word) for word, _ in new), np.uint64, len(new))
            for at in range(0, len(new), 128):
                part = new[at:at + 128]
                self.ranks[start + at:start + at + len(part)] = ranks(
                    digests[at:at + 128], np.fromiter((count for _, count in part), np.float64, len(part)))
            self.places.update(zip(new, range(start, start + len(new))))
        return self.ranks[[self.places[t] for t in terms]]


@F.pandas_udf(BinaryType())
def _signatures(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    sampler = _Sampler()
    for batch in texts:
        yield batch.map(sampler.signature)


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    pairs = zip(a, b)
    return pd.Series([None if x is None or y is None else
                      float((np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean()) for x, y in pairs],
                     dtype="float64")


def fingerprint(text: Column) -> Column:
    """Signature (binary) of a text: ``SAMPLES`` samples of two bytes.

    Words are lower-case and separated by white space.  Equal texts have equal signatures;
    all texts without words (also null) share one that resembles no other.
    """
    return _signatures(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two signatures: an estimate of their texts' generalised
    Jaccard similarity, with a standard error of at most 0.045; null if either is null."""
    return _likeness(a, b)
