import hashlib
import random

import pytest

from coldtrail.llm.suffix_dedup import difference_cover, repeated_spans


def by_hand(texts, length):
    """Every string of ``length`` bytes at every place, compared by a plain dictionary."""
    places = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            places.setdefault(t[i:i + length], []).append((d, i))
    gone = [bytearray(len(t)) for t in texts]
    for found in places.values():
        if len(found) > 1:
            for d, i in found:
                gone[d][i:i + length] = b"\1" * length
    out = []
    for t, g in zip(texts, gone):
        kept = bytes(c for c, x in zip(t, g) if not x)
        spans = [s for s in bytes(g).split(b"\0") if s]
        out.append((len(t), sum(g), len(spans), hashlib.sha256(kept).hexdigest()))
    return out


def result(spark, rows, length):
    df = spark.createDataFrame(rows, "doc_id long, text string, start string, kept int")
    return {r.doc_id: (r.n_bytes, sum(s.stop - s.start for s in r.spans), len(r.spans), r.kept_sha256)
            for r in repeated_spans(df, length).collect()}


def test_difference_cover_gives_every_difference():
    period, residues = difference_cover(7)
    assert (period, len(residues)) == (57, 8)
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


@pytest.mark.parametrize("length", [33, 60, 400])
def test_equals_plain_comparison(spark, length):
    rng = random.Random(length)
    letters = "ab é"
    shared = ["".join(rng.choice(letters) for _ in range(rng.randint(length // 2, 3 * length))) for _ in range(6)]
    texts = ["", None, "short", "a" * (2 * length + 7), "é" * length, "x" * (length - 1)]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            piece = rng.choice(shared)
            a = rng.randint(0, len(piece) // 3)
            parts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 2 * length))), piece[a:]]
        texts.append("".join(parts))
    texts += texts[-3:] + [texts[10] + texts[10]]
    expected = by_hand([(t or "").encode() for t in texts], length)
    got = result(spark, [(i, t, "extra", 1) for i, t in enumerate(texts)], length)
    assert [got[i] for i in range(len(texts))] == expected
    assert sum(e[1] > 0 for e in expected) > 30


def test_text_longer_than_a_slice(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(300_000))
    got = result(spark, [(1, long, "", 0), (2, "start|" + long[131_000:131_500], "", 0)], 400)
    assert got[1][1:3] == (500, 1) and got[2][1:3] == (500, 1)


def test_empty_table(spark):
    assert result(spark, [], 400) == {}
