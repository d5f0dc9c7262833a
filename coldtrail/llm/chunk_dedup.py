"""Remove passages that repeat across documents, by content-defined chunks.

A gear rolling hash reads each text; where its value has a fixed pattern, the text is cut.
Cuts depend only on the bytes just before them, so an insertion shifts no later cut and two
copies of a passage fall into the same chunks.  Chunks are compared by digest over the
whole corpus; the first copy of a chunk stays.

A few common words can repeat by chance, so a chunk is removed only as part of a run of at
least two repeated neighbouring chunks that together reach ``min_bytes``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from coldtrail.llm.blocks import BLOCK, FIRST, ask, distinct, in_blocks, in_order, joined_text, replies_of, tell
from coldtrail.llm.hashing import BYTE_DIGESTS

GEAR = (BYTE_DIGESTS >> np.uint64(32)).astype(np.uint32)
# These four bits depend on the last 16 bytes. Each more would double the distance of the cuts,
# and a copied passage of 50 words would too often hold no two whole chunks.
CUT_BITS = np.uint32(0x0000F000)
MIN_CHUNK, MAX_CHUNK = 16, 256
SLICE = 1 << 18


def _marks(data: np.ndarray) -> np.ndarray:
    """Positions before which the text may be cut.

    The rolling hash ``h = 2 * h + gear[byte]`` over the last 16 bytes is a weighted sum,
    built here from sums of doubling width.
    """
    found = [np.empty(0, np.int64)]
    for at in range(0, len(data), SLICE):
        low = max(at - 15, 0)
        h = GEAR[data[low:at + SLICE]]
        for width in (1, 2, 4, 8):
            h[width:] += h[:-width] << np.uint32(width)
        found.append(np.flatnonzero(h[at - low:] & CUT_BITS == 0) + at + 1)
    marks = np.concatenate(found)
    marks = marks[marks < len(data)]
    return marks[data[marks] & 0xC0 != 0x80]  # never inside a character


def cut(text: np.ndarray) -> list[int]:
    """Ends of the chunks of one UTF-8 text; none for an empty text."""
    cuts, last = [], 0
    for mark in [*_marks(text).tolist(), len(text)]:
        while mark - last > MAX_CHUNK:
            last += MAX_CHUNK
            while text[last] & 0xC0 == 0x80:
                last -= 1
            cuts.append(last)
        if mark - last >= MIN_CHUNK or mark == len(text) > last:
            cuts.append(mark)
            last = mark
    return cuts


def _chunks(table: pa.Table, text_col: str) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Chunk range of each text, the chunks' bounds in the joined data, the data, and digests."""
    data, ends = joined_text(table[text_col])
    owned, bounds = [], []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        first, last = len(bounds), a
        for end in cut(data[a:b]):
            bounds.append((last, a + end))
            last = a + end
        owned.append((first, len(bounds)))
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    keys = np.fromiter((digest(view[a:b]) for a, b in bounds), np.uint64, len(bounds))
    return owned, np.array(bounds, np.int64).reshape(-1, 2), data, keys


def _digests(table: pa.Table, id_col: str, text_col: str):
    return distinct(_chunks(in_order(table, id_col, text_col), text_col)[3])[0]


def _without_repeats(table: pa.Table, told: pa.Table, id_col: str, text_col: str, min_bytes: int) -> pa.Table:
    table = in_order(table, id_col, text_col)
    owned, bounds, data, keys = _chunks(table, text_col)
    _, places = distinct(keys)
    _, first = replies_of(told)
    kept_here = np.zeros(len(keys), bool)
    kept_here[np.unique(places, return_index=True)[1]] = True
    repeated = ~(kept_here & first[places]) if len(keys) else kept_here
    texts, removed, spans = [], [], []
    for (a, b), null in zip(owned, table[text_col].is_null().to_pylist()):
        steps = np.flatnonzero(np.diff(np.concatenate(([0], repeated[a:b].view(np.int8), [0])))) + a
        gone = [(int(bounds[s, 0]), int(bounds[t - 1, 1])) for s, t in zip(steps[::2], steps[1::2])
                if t - s > 1 and bounds[t - 1, 1] - bounds[s, 0] >= min_bytes]
        kept, at = [], int(bounds[a, 0]) if b > a else 0
        for start, stop in gone:
            kept.append(data[at:start].tobytes())
            at = stop
        kept.append(data[at:int(bounds[b - 1, 1])].tobytes() if b > a else b"")
        texts.append(None if null else b"".join(kept).decode("utf-8", "replace"))
        removed.append(sum(t - s for s, t in gone))
        spans.append(len(gone))
    table = table.set_column(table.column_names.index(text_col), text_col, pa.array(texts, pa.string()))
    return (table.drop_columns([BLOCK]).append_column("removed_bytes", pa.array(removed, pa.int64()))
            .append_column("removed_spans", pa.array(spans, pa.int64())))


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_bytes: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of the text, plus ``removed_bytes`` and
    ``removed_spans``.

    Every row and every other column stays as it is, in any order.  The copy that stays is
    the same on every run.  Null texts stay null, texts under ``min_bytes`` are never cut,
    a later full copy of a longer text becomes empty, and an empty table stays empty.
    Columns of ``docs`` named ``removed_bytes`` or ``removed_spans`` are replaced.
    """
    docs = docs.drop("removed_bytes", "removed_spans")
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema]
                          + [T.StructField("removed_bytes", T.LongType()), T.StructField("removed_spans", T.LongType())])
    rows, blocks = in_blocks(docs, id_col, text_col)
    replies = ask(rows.select(BLOCK, id_col, text_col), blocks, partial(_digests, id_col=id_col, text_col=text_col),
                  wanted=(FIRST,))
    return tell(rows, replies, partial(_without_repeats, id_col=id_col, text_col=text_col, min_bytes=min_bytes), schema)
