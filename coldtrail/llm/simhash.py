"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

Texts with nearly the same word shingles get 64-bit fingerprints that differ in few bits.
To find all pairs within ``max_bits``, fingerprints are dealt out by a tree: a node holds a
vantage point and a distance, and sends a fingerprint to its near or far side.  By the
triangle inequality, two fingerprints within ``max_bits`` can part only if the far one lies
within ``max_bits`` of the border; such a fingerprint goes to both sides, so that each pair
meets in a leaf.  The tree is built on a bounded sample and every fingerprint goes through
it; each leaf is then split further by the same rule and compared in full.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.components import connected_components
from coldtrail.session import cut_lineage

SEED = 42
LEAF_ROWS = 1024          # fingerprints that a leaf of the dealing tree is meant to hold
SAMPLE_ROWS = 1 << 19     # most fingerprints (8 bytes each) that the tree is built on
SAMPLE_PER_LEAF = 32
COMPARED = 256            # a set of this size is compared in full


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z count as a-z; words are separated by ASCII white space; a text with fewer words than
    a shingle is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    count = max(len(words) - shingle + 1, 1)
    ends = starts[min(shingle, len(words)):]
    bits = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in
                              zip(starts[at:min(at + (1 << 14), count)], ends[at:at + (1 << 14)])), ">u8")
        bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > count).tobytes(), "big")


def _fingerprints(batches, shingle):
    for batch in batches:
        values = np.fromiter((fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()), np.uint64,
                             batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "bits"])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def split(points: np.ndarray, max_bits: int) -> tuple | None:
    """The vantage point and distance that part these points best; None if none parts them well."""
    best, n = (0.8 * len(points) ** 2, None), len(points)
    for point in points[np.linspace(0, n - 1, 12).astype(int)]:
        inside = np.cumsum(np.bincount(distances(points, point), minlength=65))
        near = inside[np.minimum(np.arange(65) + max_bits, 64)].astype(float)
        work = near ** 2 + (n - inside.astype(float)) ** 2
        border = int(work.argmin())
        if work[border] < best[0]:
            best = work[border], (point, border)
    return best[1]


def build_tree(points: np.ndarray, max_bits: int, least: int):
    """Nested ``(point, border, near, far)``; a leaf is None."""
    found = split(points, max_bits) if len(points) > least else None
    if found is None:
        return None
    away = distances(points, found[0])
    return (*found, build_tree(points[away <= found[1] + max_bits], max_bits, least),
            build_tree(points[away > found[1]], max_bits, least))


def leaves(tree, points: np.ndarray, max_bits: int, rows: np.ndarray, name: int = 1):
    """``(leaf, rows)`` for each leaf that some of the points reach."""
    if tree is None or not len(rows):
        yield name, rows
        return
    point, border, near, far = tree
    away = distances(points[rows], point)
    yield from leaves(near, points, max_bits, rows[away <= border + max_bits], 2 * name)
    yield from leaves(far, points, max_bits, rows[away > border], 2 * name + 1)


def _dealt(batches, tree, max_bits):
    for batch in batches:
        points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for leaf, rows in leaves(tree, points, max_bits, np.arange(len(points))):
            if len(rows):
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array([str(leaf)] * len(rows)), *part.columns],
                                                 ["leaf", "bits", "node"])


def groups(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point the first point that it reaches over steps of at most ``max_bits``."""
    first = np.arange(len(points))
    step = max(1, (1 << 20) // max(len(points), 1))
    while True:
        found = first.copy()
        for at in range(0, len(points), step):
            near = distances(points[at:at + step, None], points[None, :]) <= max_bits
            found[at:at + step] = np.where(near, first[None, :], len(points)).min(1)
        found = np.minimum(found, found[found])
        if (found == first).all():
            return first
        first = found


def _linked(table: pa.Table, max_bits: int) -> pa.Table:
    """Links that join the same fingerprints as all close pairs of the leaf do."""
    table = table.sort_by("node")
    points, nodes = table["bits"].to_numpy().view(np.uint64), table["node"].to_numpy()
    tree = build_tree(points, max_bits, COMPARED)
    a, b = [nodes[:0]], [nodes[:0]]
    for _, rows in leaves(tree, points, max_bits, np.arange(len(points))):
        first = groups(points[rows], max_bits)
        linked = np.flatnonzero(first != np.arange(len(rows)))
        a.append(nodes[rows[linked]])
        b.append(nodes[rows[first[linked]]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links between fingerprints within ``max_bits``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts without words
    (also null) share fingerprint 0 and are linked like any other; an empty table gives no
    rows.  A row without ``doc_id`` gets the id of its group but never names one.
    """
    prints = cut_lineage(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                         .mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, bits long"))
    # Equal fingerprints are one node, named by their smallest document.
    nodes = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    named = nodes.where("node is not null")
    count = named.count()
    wanted = min(SAMPLE_ROWS, SAMPLE_PER_LEAF * max(1, count // LEAF_ROWS))
    sample = named.where(F.pmod(F.xxhash64("bits"), F.lit(max(1, count // wanted))) == 0).select("bits").toArrow()
    points = np.sort(sample["bits"].to_numpy().view(np.uint64))
    tree = build_tree(points, max_bits, SAMPLE_PER_LEAF)
    links = (named.mapInArrow(partial(_dealt, tree=tree, max_bits=max_bits), "leaf string, bits long, node long")
             .groupBy("leaf").applyInArrow(lambda leaf: _linked(leaf, max_bits), "a long, b long"))
    nodes = nodes.join(connected_components(links), "node", "left").select("bits", F.coalesce("component", "node")
                                                                          .alias("component_id"))
    return prints.join(nodes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
