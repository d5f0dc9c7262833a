"""Find documents that contain test items of a benchmark, allowing for edits.

An item may occur with up to ``floor(max_error * length)`` edited characters.  If it is cut
into one piece more than that, at least one piece occurs unchanged.  All pieces are searched
at once (an Aho-Corasick automaton).  Short pieces also occur in other texts, so each hit is
tested again: the item is cut into grams of ``GRAM`` characters, and an edit changes at most
one of them, so more missing grams than allowed edits rule the place out.  At the remaining
places the whole item is compared by Myers' bit-parallel edit distance.  Letter case and white
space are levelled first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_CHARS = 2_000_000  # characters of items that are searched in one pass over the documents
GRAM = 4


def level(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where that part ends.

    Column differences of the edit-distance table are kept in the bits of two numbers, so
    one character of the text costs a handful of operations for the whole item.
    """
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, char in enumerate(text, 1):
        same = places.get(char, 0)
        level_ = same | down
        diagonal = (((same & up) + up) ^ up) | same
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up = fall | (full & ~(level_ | rise))
        down = rise & level_
        if edits < best[0]:
            best = (edits, end)
    return best


class _Searcher:
    def __init__(self, items: list[tuple[int, str]], max_error: float):
        self.items, self.edits = items, [int(len(text) * max_error) for _, text in items]
        self.grams = [[text[a:a + GRAM] for a in range(0, len(text), GRAM)] for _, text in items]
        pieces = defaultdict(list)
        for i, (_, text) in enumerate(items):
            count = self.edits[i] + 1
            cuts = [len(text) * k // count for k in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((i, b))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def _may_hold(self, i: int, around: str) -> bool:
        """Whether a text has enough of an item's grams to contain it within its allowed edits."""
        left = self.edits[i]
        for gram in self.grams[i]:
            if gram not in around:
                left -= 1
                if left < 0:
                    return False
        return True

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item_id, edits, end)`` of the best match of each item that the text contains."""
        starts = defaultdict(set)
        for end, owners in self.automaton.iter(text):
            for i, offset in owners:
                starts[i].add(end + 1 - offset)
        for i, found in starts.items():
            (name, item), edits = self.items[i], self.edits[i]
            exact = text.find(item)
            if exact >= 0:
                yield name, 0, exact + len(item)
                continue
            found = [s for s in sorted(found) if self._may_hold(i, text[max(0, s - edits):s + len(item) + edits])]
            best, window = (edits + 1, 0), None
            for start in [*found, None]:
                if window and start is not None and start <= window[1] + edits:
                    window = window[0], start
                    continue
                if window:
                    low = max(0, window[0] - edits)
                    away, end = best_match(item, text[low:window[1] + len(item) + edits])
                    best = min(best, (away, low + end))
                window = start, start
            if best[0] <= edits:
                yield name, *best


def _matches(batches, items, max_error):
    searcher = _Searcher(items, max_error)
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows += [(doc, item, edits, end) for item, edits, end in searcher.find(level(text))]
        doc, item, edits, end = zip(*rows) if rows else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(item, pa.int64()),
                                          pa.array(edits, pa.int32()), pa.array(end, pa.int64())],
                                         ["doc_id", "item_id", "edits", "end"])


def _item_blocks(benchmark: DataFrame, min_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = level(row.text)
        if len(item) < min_chars:
            continue
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, item))
        size += len(item)
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.1,
                         min_chars: int = 30) -> DataFrame:
    """One row per document and test item that it contains: ``doc_id, item_id, edits`` and
    ``end``, where the best match ends in the levelled text.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are
    ignored.  Items under ``min_chars`` characters (also null ones) are not searched, since
    ordinary prose contains them.  Null and empty texts contain nothing; repeated rows are
    reported each.  A large benchmark is searched in blocks of ``BLOCK_CHARS`` characters,
    each in a pass over the documents; only one block at a time is held by a task.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, edits int, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark, min_chars):
        found = found.union(docs.mapInArrow(partial(_matches, items=items, max_error=max_error), schema))
    return found
