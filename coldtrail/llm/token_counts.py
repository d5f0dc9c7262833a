"""Count the tokens of documents and keep the counts right under edits.

A text is cut into segments at places where a tokenizer's split pattern always cuts, so that
the segments' token counts add up to the text's.  Above the segments stands a binary tree
whose nodes hold the characters and tokens below them.  An edit finds its segments by
walking down the tree, encodes only those again (and a neighbour, if the edit breaks the cut
between them), and updates the sums on their way up.
"""

from __future__ import annotations

import base64
import os
import re
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to byte-level vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 256  # characters from which a segment is cut at the next chance
# The pattern always cuts before a single space between two visible characters.
CUT = re.compile(r"(?<=\S) (?=\S)")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level tokenizer from the contents of a rank file (``base64-token rank`` lines)."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def segments(text: str) -> list[str]:
    out, last = [], 0
    while found := CUT.search(text, last + SEGMENT):
        out.append(text[last:found.start()])
        last = found.start()
    return [*out, text[last:]]


class CountTree:
    """A text with the token counts of its segments, summed up in a tree.

    ``chars`` and ``tokens`` are heaps: node ``i`` has children ``2i`` and ``2i + 1``, the
    segments are the last half, node 1 is the whole text.
    """

    def __init__(self, text: str, count):
        self.text, self.count, self.encoded = text, count, 0
        parts = segments(text)
        self.size = 1 << (len(parts) - 1).bit_length()
        self.chars, self.tokens = [0] * 2 * self.size, [0] * 2 * self.size
        for i, part in enumerate(parts, self.size):
            self.chars[i], self.tokens[i] = len(part), count(part)
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` (the last one for the text's end), and its start."""
        i, start = 1, 0
        while i < self.size:
            i *= 2
            if at >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i, start

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on (both cut to the text) by ``inserted``."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(removed, 0), len(self.text))
        first, low = self._find(start)
        last, high = self._find(max(stop - 1, start))
        high += self.chars[last]
        self.text = self.text[:start] + inserted + self.text[stop:]
        moved = len(inserted) - (stop - start)
        while low and not CUT.match(self.text, low):
            first, low = self._find(low - 1)
        while high + moved < len(self.text) and not CUT.match(self.text, high + moved):
            last, beyond = self._find(high)
            high = beyond + self.chars[last]
        region = self.text[low:high + moved]
        self.encoded += len(region)
        changed = range(first, last + 1)
        # The region's segments take the old places; what does not fit stays in the last one.
        parts = segments(region)
        parts = parts[:len(changed) - 1] + ["".join(parts[len(changed) - 1:])]
        parts += [""] * (len(changed) - len(parts))
        for i, part in zip(changed, parts):
            self.chars[i], self.tokens[i] = len(part), self.count(part)
        a, b = first // 2, last // 2
        while a:
            for i in range(a, b + 1):
                self._add_up(i)
            a, b = a // 2, b // 2


def _counted(batches, ranks_file):
    with open(SparkFiles.get(ranks_file), "rb") as file:
        encoding = load_encoding(file.read())
    count = lambda part: len(encoding.encode_ordinary(part)) if part else 0
    for batch in batches:
        rows = []
        for doc, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
            tree = CountTree(text or "", count)
            before = tree.chars[1], tree.tokens[1]
            for edit in edits or []:
                if edit is not None:
                    tree.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
            rows.append((doc, *before, tree.chars[1], tree.tokens[1], tree.encoded))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                         [pa.array([], pa.int64())] * 6, COLUMNS)


COLUMNS = ["doc_id", "n_chars", "n_tokens", "edited_chars", "edited_tokens", "encoded_again"]


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: ``doc_id, n_chars, n_tokens``, the same after its edits
    (``edited_chars, edited_tokens``) and ``encoded_again``, the characters that the edits
    made it encode again.

    ``docs`` has ``doc_id, text`` and optionally ``edits``, an array of
    ``struct<start, removed, inserted>`` applied one after another, each in characters of
    the text as the edits before left it; positions outside the text are moved to its ends.
    Other columns are ignored.  A null text counts as empty, null edits change nothing, and
    an empty table gives no rows.  ``ranks_path`` names a byte-level rank file; Spark hands
    it to the executors.
    """
    if "edits" not in docs.columns:
        docs = docs.withColumn("edits", F.lit(None))
    edits = F.col("edits").cast("array<struct<start: long, removed: long, inserted: string>>")
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return docs.select("doc_id", "text", edits.alias("edits")).mapInArrow(
        partial(_counted, ranks_file=os.path.basename(ranks_path)), ", ".join(f"{c} long" for c in COLUMNS))
