"""Find license notices in documents by MinHash bands over overlapping windows.

Texts are read as shingles of five words.  A notice of k shingles is looked for in windows of
2w shingles that start every w shingles, w being the power of two from k up, so that each
place where it can stand lies inside a window.  A window and a notice become candidates if
the lowest shingle hash is the same under any of several hash functions (bands of one row);
their number is set so that a notice is missed with a chance of at most ``MISSED``.  A
candidate counts if the window holds enough of the notice's shingles exactly.

Related licenses share most of their notice's words.  Where notices of several licenses match
the same place, only the license whose notice fits best is reported.
"""

from __future__ import annotations

import math
import re
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from coldtrail.llm.hashing import combine, scatter

SHINGLE = 5
MISSED = 1e-6
WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")

# Short notices and standard headers by which files name their license (public texts).
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version",
                "it under the terms of the GNU General Public License version 2 as published by the Free Software "
                "Foundation"],
    "LGPL-3.0": ["it under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version"],
    "LGPL-2.1": ["it under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation; either version 2.1 of the License, or (at your option) any later version"],
    "AGPL-3.0": ["it under the terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "CC0-1.0": ["all copyright and related and neighboring rights to this software to the public domain worldwide",
                "has waived all copyright and related or neighboring rights to", "Licensed under CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "EPL-1.0": ["are made available under the terms of the Eclipse Public License v1.0 which accompanies this "
                "distribution"],
    "EPL-2.0": ["are made available under the terms of the Eclipse Public License 2.0 which is available at",
                "are made available under the terms of the Eclipse Public License v2.0 which accompanies this "
                "distribution"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}


class _Digests(dict):
    def __missing__(self, word):
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(words: np.ndarray) -> np.ndarray:
    """Digests of all runs of five word digests."""
    if len(words) < SHINGLE:
        return np.empty(0, np.uint64)
    pairs = combine(words[:-1], words[1:])
    return scatter(combine(combine(pairs[:-3], pairs[2:-1]), words[4:]))


def _multiplier(band: int) -> np.uint64:
    """An odd factor; multiplying by it permutes the 64-bit numbers."""
    return scatter(np.array([band + 1], np.uint64))[0] | np.uint64(1)


class _Notices:
    """Notices with equally wide windows."""

    def __init__(self, width: int, notices: list[tuple[str, np.ndarray]], least: float):
        self.width, self.notices = width, notices
        size = min(len(s) for _, s in notices)
        alike = least * size / (2 * width + (1 - least) * size)
        self.bands = math.ceil(math.log(MISSED) / math.log(1 - alike))
        self.lowest = [[(s * _multiplier(b)).min() for _, s in notices] for b in range(self.bands)]

    def candidates(self, text: np.ndarray) -> set[tuple[int, int]]:
        """``(start of a window, notice)``"""
        width, found = self.width, set()
        padded = np.full(-(-len(text) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        for band in range(self.bands):
            np.multiply(text, _multiplier(band), out=padded[:len(text)])
            low = padded.reshape(-1, width).min(1) if width > 1 else padded
            # The lowest hash of a window is that of one of its two halves.
            for i, lowest in enumerate(self.lowest[band]):
                for half in np.flatnonzero(low == lowest).tolist():
                    found |= {(max(half - 1, 0) * width, i), (half * width, i)}
        return found


def _prepared(templates: dict[str, list[str]], least: float) -> list[_Notices]:
    by_width, digests = {}, _Digests()
    for name, texts in templates.items():
        for text in texts:
            words = [digests[w] for w in WORD.findall(text.lower())]
            if len(words) < SHINGLE:
                raise ValueError(f"a notice needs {SHINGLE} words: {text!r}")
            found = np.unique(shingles(np.array(words, np.uint64)))
            by_width.setdefault(1 << (len(words) - SHINGLE).bit_length(), []).append((name, found))
    return [_Notices(width, notices, least) for width, notices in sorted(by_width.items())]


def _place(held: np.ndarray, size: int) -> tuple[int, int, int]:
    """The stretch of ``size`` shingles that holds most of a notice: how many, the first and the last."""
    sums = np.concatenate(([0], np.cumsum(held), np.full(size, held.sum())))
    inside = sums[size:] - sums[:-size]
    start = int(inside.argmax())
    places = np.flatnonzero(held[start:start + size]) + start
    return len(places), int(places[0]), int(places[-1])


def _best_fits(hits: set[tuple]) -> list[tuple]:
    """Hits ``(fit, size, name, first, last, share)`` without those that overlap a better one of another license."""
    kept = []
    for hit in sorted(hits, key=lambda h: (-h[0], -h[1], h[2:])):
        if all(hit[2] == k[2] or hit[4] < k[3] or k[4] < hit[3] for k in kept):
            kept.append(hit)
    return kept


def _scanned(batches, templates, least):
    prepared = _prepared(templates, least)
    for batch in batches:
        digests, rows = _Digests(), []
        texts = [WORD.findall((t or "").lower()) for t in batch.column(1).to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        words = np.concatenate([np.empty(0, np.uint64),
                                *[np.fromiter(map(digests.__getitem__, t), np.uint64, len(t)) for t in texts]])
        found = shingles(words)
        owner = np.repeat(np.arange(len(texts)), sizes)
        whole = owner[:len(found)] == owner[len(words) - len(found):]  # not across two texts
        hits: dict[int, set[tuple]] = {}
        for group in prepared:
            for start, i in group.candidates(found):
                name, notice = group.notices[i]
                window = slice(start, start + 2 * group.width)
                held = np.isin(found[window], notice) & whole[window]
                for doc in np.unique(owner[window][:len(held)][held]).tolist():
                    mine = held & (owner[window][:len(held)] == doc)
                    share = len(np.unique(found[window][mine])) / len(notice)
                    if share >= least:
                        count, first, last = _place(mine, len(notice))
                        shift = start - int(ends[doc] - sizes[doc])
                        hits.setdefault(doc, set()).add(
                            (count / len(notice), len(notice), name, first + shift, last + shift, share))
        best: dict[tuple[int, str], tuple[float, int]] = {}
        for doc, found_here in hits.items():
            for _, _, name, first, _, share in _best_fits(found_here):
                best[doc, name] = max(best.get((doc, name), (0.0, -first)), (share, -first))
        for (doc, name), (share, first) in sorted(best.items()):
            rows.append((batch.column(0)[doc].as_py(), name, share, -first))
        doc, name, share, first = zip(*rows) if rows else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(name, pa.string()),
                                          pa.array(share, pa.float64()), pa.array(first, pa.int64())],
                                         ["doc_id", "license", "containment", "first_word"])


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per document and license named in it: ``doc_id, license, containment`` (the
    share of a notice's shingles that stand together) and ``first_word``, where it begins.

    ``templates`` maps a license to its notices of five words or more (default ``NOTICES``);
    a notice counts from a containment of ``least``, unless another license's notice fits the
    same place better.  Case and punctuation are ignored.
    ``docs`` has ``doc_id, text``; other columns are ignored; null and empty texts name no
    license; repeated rows are reported each.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scanned, templates=templates or NOTICES, least=least),
        "doc_id long, license string, containment double, first_word long")
