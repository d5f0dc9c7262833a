"""Ask the whole corpus about the keys of each block of documents.

Several operators must know, for millions of keys in every document (n-grams, chunks,
byte windows), how often each key occurs in the rest of the corpus.  One shuffled row per
key would move many times the size of the texts.  Here documents are dealt into blocks of
a few megabytes, and the question is asked per block:

1. ``ask``: each block lists its distinct keys, sorted, with counts, cut into key ranges;
2. ``answer``: each key range gathers the lists of all blocks, sorts them and counts, and
   sends every block back a list aligned with what it asked: occurrences in other blocks,
   and whether the block is the first (lowest-numbered) one that has the key, as far as wanted;
3. ``tell``: each block gets its documents and the replies, and finishes its work.

A key that fills a third of the corpus is one entry per block, so no task is hot.
Everything stays in one lazy plan: the shuffle of the documents is shared by all steps, and
a lost executor costs a recomputation of its partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6 << 20
BLOCK = "_block"

_ASKED = "_range int, _block int, _round int, keys binary, counts binary"
_REPLY = "_block int, _round int, _range int, size int, elsewhere binary, first binary"
ELSEWHERE, FIRST = "elsewhere", "first"          # what a reply can tell about each key
_TYPES = {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.uint64}

Keys = tuple[np.ndarray, np.ndarray]


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a block number, and the number of blocks.

    The number follows the size of the texts, so that a block keeps its size as the corpus
    grows; a single longer text makes a longer block.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(size / block_bytes), parts)
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")), blocks


def joined_text(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column end to end as bytes, and the offsets of their ends; null counts as empty."""
    texts = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]
                             or [pa.array([], pa.large_binary())]).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return (data[ends[0]:ends[-1]], ends - ends[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def in_order(table: pa.Table, id_col: str, text_col: str) -> pa.Table:
    """The rows of a block in a fixed order, whatever order the shuffle delivered them in."""
    return table.take(pc.sort_indices(table, [(id_col, "ascending"), (text_col, "ascending")]))


def distinct(keys: np.ndarray) -> tuple[Keys, np.ndarray]:
    """Sorted distinct keys with counts, and for each input key its place among them."""
    values, places, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (values, counts), places


def _listed(keys: Keys, block: int, turn: int, ranges: int) -> pa.Table:
    """A block's keys and counts, cut into ranges of keys."""
    values, counts = keys
    edges = [(i << 64) // ranges for i in range(1, ranges)]
    cuts = [0, *np.searchsorted(values, np.array(edges, np.uint64)), len(values)]
    parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.table({
        "_range": pa.array([i for i, _, _ in parts], pa.int32()),
        "_block": pa.array([block] * len(parts), pa.int32()),
        "_round": pa.array([turn] * len(parts), pa.int32()),
        "keys": pa.array([_planes(values[a:b]) for _, a, b in parts], pa.binary()),
        "counts": pa.array([_narrow(counts[a:b]) for _, a, b in parts], pa.binary()),
    })


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys with their bytes of equal significance side by side: the upper ones hardly
    change, so that Spark's shuffle compression can shrink them."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes each that hold the largest of them."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _widened(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, _TYPES[len(data) // count]).astype(np.int64)


def _answered(table: pa.Table, wanted: tuple[str, ...]) -> pa.Table:
    """Replies to all blocks for one range of keys."""
    table = table.sort_by([("_round", "ascending"), ("_block", "ascending")])
    keys = [_from_planes(k.as_buffer()) for k in table["keys"]]
    sizes = [len(k) for k in keys]
    ends = np.cumsum([0, *sizes])
    _, firsts, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    replies = {}
    if ELSEWHERE in wanted:
        counts = np.concatenate([_widened(c.as_py(), n) for c, n in zip(table["counts"], sizes)])
        elsewhere = np.bincount(places, weights=counts).astype(np.int64)[places] - counts
        replies[ELSEWHERE] = [_narrow(elsewhere[a:b]) for a, b in zip(ends, ends[1:])]
    if FIRST in wanted:
        first = np.zeros(len(places), bool)
        first[firsts] = True
        replies[FIRST] = [np.packbits(first[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
    return pa.table({"_block": table["_block"], "_round": table["_round"], "_range": table["_range"],
                     "size": pa.array(sizes, pa.int32()),
                     **{c: pa.array(replies.get(c, [None] * len(sizes)), pa.binary()) for c in (ELSEWHERE, FIRST)}})


def replies_of(replies: pa.Table, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For the sorted distinct keys a block asked about in one round: their occurrences in
    other blocks, and whether this block is the first one that has them.  Empty if not wanted."""
    rows = replies.filter(pc.equal(replies["_round"], turn)).sort_by("_range")
    sizes = rows["size"].to_pylist()
    elsewhere = [_widened(x, n) for x, n in zip(rows[ELSEWHERE].to_pylist(), sizes) if x is not None]
    first = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(rows[FIRST].to_pylist(), sizes) if x is not None]
    return np.concatenate([np.empty(0, np.int64), *elsewhere]), np.concatenate([np.empty(0, np.uint8), *first]).astype(bool)


def ask(docs: DataFrame, blocks: int, keys_of: Callable[..., Keys], replies: DataFrame | None = None,
        turn: int = 0, wanted: tuple[str, ...] = (ELSEWHERE, FIRST)) -> DataFrame:
    """The corpus's replies about the keys that ``keys_of`` lists for each block.

    ``keys_of`` takes the block's rows as an Arrow table and, in a later round, also the
    replies of earlier rounds.  Only what is ``wanted`` is worked out and sent.
    """
    if replies is None:
        def listed(table):
            return _listed(keys_of(table), table[BLOCK][0].as_py(), turn, blocks)
        asked = docs.groupBy(BLOCK).applyInArrow(listed, _ASKED)
    else:
        def listed_again(table, told):
            return _listed(keys_of(table, told), table[BLOCK][0].as_py(), turn, blocks)
        asked = docs.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(listed_again, _ASKED)
    return asked.groupBy("_range").applyInArrow(lambda table: _answered(table, wanted), _REPLY)


def tell(docs: DataFrame, replies: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """The result of ``finish`` on each block's rows and the replies to it."""
    return docs.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(finish, schema)
