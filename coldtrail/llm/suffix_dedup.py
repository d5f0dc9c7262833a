"""Remove long byte strings that occur more than once in a corpus, exactly.

A byte goes when it lies in a string of ``length`` bytes that also starts at another place,
in any document, the same one included.  In terms of a suffix array: a suffix ties with
another one over ``length`` bytes.  The suffixes are handled blockwise, one bucket (a range
of keys) at a time, and never all at once:

* A difference cover picks a few positions in every ``PERIOD`` bytes such that any two
  equal strings hold a picked position at the same place.  A suffix can tie only if a
  picked string near it occurs again, which rules out nearly all text that is unique.
* Between cuts that the text itself sets, a run of suffixes that occurs again as a whole is
  settled as a whole; one copy of it stays to stand for it.
* The suffixes that are left are dealt into buckets, each bucket is sorted, and neighbours
  are compared.

Buckets are ordered by a 64-bit digest of a suffix's first ``length`` bytes instead of by
the bytes: the order serves only to bring ties together.  Two different strings among n
compared ones share a digest with a chance of about n * n / 2**65.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.blocks import ELSEWHERE, ask, distinct, in_blocks, in_order, joined_text, replies_of, tell
from coldtrail.llm.hashing import window_digests

SLICE = 1 << 17
ANCHOR = 32


def difference_cover(prime: int) -> tuple[int, list[int]]:
    """A period of ``prime**2 + prime + 1`` and ``prime + 1`` residues whose differences
    give every residue of the period (a perfect difference set, found by search in the
    field of ``prime**3`` elements)."""
    period = prime * prime + prime + 1

    def times_x(a, poly):
        top = a[2]
        return ((-top * poly[0]) % prime, (a[0] - top * poly[1]) % prime, (a[1] - top * poly[2]) % prime)

    for c0 in range(1, prime):
        for c1 in range(prime):
            for c2 in range(prime):
                power, plane = (1, 0, 0), []
                for i in range(period):
                    if power[2] == 0:
                        plane.append(i)
                    power = times_x(power, (c0, c1, c2))
                if len(plane) == prime + 1 and len({(a - b) % period for a in plane for b in plane}) == period:
                    return period, plane
    raise ValueError(f"{prime} is not a prime")


def _cover_for(length: int) -> tuple[int, np.ndarray]:
    """The widest cover that leaves strings of at least a quarter of ``length`` to compare."""
    primes = [p for p in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31) if (p * p + p + 1) * 4 <= 3 * length + 4]
    if not primes:
        return 1, np.array([0])
    period, residues = difference_cover(primes[-1])
    return period, np.array(residues)


class _Block:
    """The texts of one block end to end, and the positions at which suffixes start."""

    def __init__(self, table: pa.Table, length: int, cover: tuple[int, np.ndarray]):
        self.table = in_order(table, "doc_id", "text")
        self.data, self.ends = joined_text(self.table["text"])
        self.length, (self.period, self.residues) = length, cover
        self.short = length - self.period + 1
        self.starts = np.ones(len(self.data), bool)  # a whole string fits between here and the end of the text
        for a, b in zip(self.ends[:-1].tolist(), self.ends[1:].tolist()):
            self.starts[max(a, b - length + 1):b] = False
        self._scan()

    def _digests(self, lengths):
        """Digests of the windows of these lengths, a slice of the data at a time."""
        for at in range(0, len(self.data), SLICE):
            yield at, window_digests(self.data[at:at + SLICE + self.length - 1], lengths)

    def _scan(self):
        ends, length, n = self.ends, self.length, len(self.data)
        picked = np.concatenate([np.empty(0, np.int64)] + [
            (np.arange(a, b - self.short + 1, self.period)[:, None] + self.residues).ravel()
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()) if b - a >= length])
        stops = ends[np.searchsorted(ends, picked, side="right")] if len(picked) else picked
        self.picked = np.sort(picked[picked + self.short <= stops])
        keys, hits = [], np.zeros(n, bool)
        for at, (anchors, short) in self._digests((ANCHOR, self.short)):
            mine = self.picked[np.searchsorted(self.picked, at):np.searchsorted(self.picked, at + SLICE)]
            keys.append(short[mine - at])
            anchors = anchors[:SLICE]
            hits[at:at + len(anchors)] = anchors >> np.uint64(58) == 0
        hits[1:] &= ~hits[:-1]
        hits &= self.starts
        # Runs of suffixes: from a text's start or a cut to the next cut or the last suffix.
        firsts = ends[:-1][np.diff(ends) >= length]
        hits[firsts] = True
        self.runs = np.flatnonzero(hits)
        lasts = ends[1:][np.diff(ends) >= length] - length + 1
        self.run_ends = np.minimum(np.append(self.runs[1:], n), lasts[np.searchsorted(firsts, self.runs, "right") - 1]) \
            if len(self.runs) else self.runs
        view = memoryview(np.ascontiguousarray(self.data))
        digest = xxhash.xxh3_64_intdigest
        run_keys = np.fromiter((digest(view[a:b + length - 1], 1) for a, b in
                                zip(self.runs.tolist(), self.run_ends.tolist())), np.uint64, len(self.runs))
        self.keys = np.concatenate([np.empty(0, np.uint64), *keys, run_keys])

    def settle(self, replies: pa.Table):
        """Which suffixes tie for sure, and which have to be compared one by one."""
        (_, counts), places = distinct(self.keys)
        elsewhere, first = replies_of(replies, 0)
        again = (elsewhere + counts > 1)[places]
        n = len(self.data)
        near = np.zeros(n + 1, np.int32)
        hot = self.picked[again[:len(self.picked)]]
        np.add.at(near, np.maximum(hot - self.period + 1, 0), 1)
        np.add.at(near, hot + 1, -1)
        open_ = (np.cumsum(near[:-1], dtype=np.int32) > 0) & self.starts
        run_places, run_again = places[len(self.picked):], again[len(self.picked):]
        _, opening = np.unique(run_places, return_index=True)
        stands = np.zeros(len(run_places), bool)
        stands[opening] = True
        stands &= first[run_places]
        tied = np.zeros(n, bool)
        for a, b, keep in zip(self.runs[run_again].tolist(), self.run_ends[run_again].tolist(),
                              stands[run_again].tolist()):
            tied[a:b] = True
            if not keep:
                open_[a:b] = False
        return tied, open_

    def suffix_keys(self, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and digests of the suffixes to compare."""
        at_, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for at in range(0, len(self.data), SLICE):
            places = np.flatnonzero(open_[at:at + SLICE])
            if len(places):
                low, high = int(places[0]), int(places[-1])
                whole, = window_digests(self.data[at + low:at + high + self.length], (self.length,))
                at_.append(places + at)
                keys.append(whole[places - low])
        return np.concatenate(at_), np.concatenate(keys)


def _samples_and_runs(table, length, cover):
    return distinct(_Block(table, length, cover).keys)[0]


def _open_suffixes(table, told, length, cover):
    block = _Block(table, length, cover)
    return distinct(block.suffix_keys(block.settle(told)[1])[1])[0]


def _removed(table, told, length, cover):
    block = _Block(table, length, cover)
    tied, open_ = block.settle(told)
    places, keys = block.suffix_keys(open_)
    (_, counts), at = distinct(keys)
    tied[places[(replies_of(told, 1)[0] + counts > 1)[at]]] = True
    edge = np.zeros(len(tied) + length + 1, np.int32)
    tied_at = np.flatnonzero(tied)
    edge[tied_at] += 1
    edge[tied_at + length] -= 1
    gone = np.cumsum(edge, dtype=np.int32)[:len(tied)] > 0
    spans, kept = [], []
    for a, b in zip(block.ends[:-1].tolist(), block.ends[1:].tolist()):
        steps = np.flatnonzero(np.diff(np.concatenate(([0], gone[a:b].view(np.int8), [0]))))
        spans.append([{"start": int(s), "stop": int(t)} for s, t in zip(steps[::2], steps[1::2])])
        kept.append(block.data[a:b][~gone[a:b]].tobytes())
    return pa.table({"doc_id": block.table["doc_id"],
                     "n_bytes": pa.array(np.diff(block.ends), pa.int64()),
                     "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     "kept": pa.array(kept, pa.binary()),
                     "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())})


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: ``doc_id, n_bytes, spans`` (start and stop of each maximal removed run,
    in bytes), ``kept`` (the remaining bytes) and ``kept_sha256``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text counts as
    empty, a text shorter than ``length`` keeps everything, an empty table gives no rows,
    and rows that share a ``doc_id`` are separate documents.
    """
    if length < ANCHOR + 1:
        raise ValueError(f"length must be over {ANCHOR}")
    cover = _cover_for(length)
    docs, blocks = in_blocks(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "text")
    know = dict(length=length, cover=cover)
    first = ask(docs, blocks, partial(_samples_and_runs, **know))
    second = ask(docs, blocks, partial(_open_suffixes, **know), replies=first, turn=1,
                 wanted=(ELSEWHERE,))
    return tell(docs, first.unionByName(second), partial(_removed, **know),
                "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary, kept_sha256 string")
