import random

from coldtrail.llm.license_scan import NOTICES, SHINGLE, WORD, scan_licenses


def plain(text, least=0.8):
    """Licenses whose notices stand in a stretch of their own length, the best one at each place."""
    words = WORD.findall((text or "").lower())
    have = [tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
    hits = []
    for name, notices in NOTICES.items():
        for notice in notices:
            w = WORD.findall(notice.lower())
            want = {tuple(w[i:i + SHINGLE]) for i in range(len(w) - SHINGLE + 1)}
            for start in range(len(have)):
                share = len(want & set(have[start:start + len(want)])) / len(want)
                if share >= least:
                    places = [i for i in range(start, min(start + len(want), len(have))) if have[i] in want]
                    hits.append((-share, -len(want), name, places[0], places[-1]))
    kept = []
    for hit in sorted(hits):
        if all(hit[2] == k[2] or hit[4] < k[3] or k[4] < hit[3] for k in kept):
            kept.append(hit)
    return {hit[2] for hit in kept}


def test_finds_whole_and_slightly_changed_notices(spark):
    rng = random.Random(6)
    notices = [(n, t) for n, texts in NOTICES.items() for t in texts]
    rows = []
    for i in range(300):
        name, notice = rng.choice(notices)
        words = notice.split()
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
        prose = lambda: " ".join(rng.choices(["licensed", "under", "the", "license", "of", "word", "mit"], k=rng.randint(0, 60)))
        text = f"{prose()}\n{' '.join(words).upper() if i % 2 else ' '.join(words)}. {prose()}"
        rows.append((i, text if i % 5 else prose(), "x"))
    rows += [(900, None, ""), (901, "", ""), (902, "Released under the", ""), (903, "MIT License", ""),
             (904, "word " * 50_000 + "Released under the MIT License.", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, license string").coalesce(2)
    got = {}
    for r in scan_licenses(df).collect():
        got.setdefault(r.doc_id, {})[r.license] = r
    assert got.pop(904)["MIT"].first_word == 50_000
    assert {i: set(found) for i, found in got.items()} == {i: plain(t) for i, t, _ in rows[:-1] if plain(t)}


def test_tells_related_licenses_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
           "License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    texts = {
        "GPL-2.0": gnu.format("General Public", "2"), "GPL-3.0": gnu.format("General Public", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public", "3"),
        "AGPL-3.0": gnu.format("Affero General Public", "3"),
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                   "neighboring rights to this software to the public domain worldwide.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse "
                   "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    }
    names = list(texts)
    rows = [(i, texts[n]) for i, n in enumerate(names)]
    rows += [(100 + i, f"{texts[a]} {texts[b]}") for i, (a, b) in enumerate(zip(names, names[1:]))]
    got = {}
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    expected = {i: {n} for i, n in enumerate(names)}
    assert got == expected | {100 + i: {a, b} for i, (a, b) in enumerate(zip(names, names[1:]))}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
