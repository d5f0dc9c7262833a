import random
from collections import defaultdict

import pytest

import corpus_pipeline
from coldtrail.llm.mixing import mix_sources


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share out, cap, and share out what is over, until nothing is."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, still = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while still and left > 1e-9:
        unit = left / sum(weight[s] for s in still)
        over = {s for s in still if target[s] + unit * weight[s] >= most * sizes[s]}
        for s in over or still:
            step = most * sizes[s] - target[s] if over else unit * weight[s]
            target[s] += step
            left -= step
        still = still - over if over else set()
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_and_budgets(spark, seed):
    rng = random.Random(seed)
    names = [None, "a", "B", "é", "zz", "empty", "", "big"][: 3 + seed * 2]
    rows = [(i, " \tword\n\x1f"[rng.randint(0, 1):] * rng.randint(0, 30) if rng.random() > .1 else None,
             "big" if rng.random() < .3 else rng.choice(names), i) for i in range(400)]
    rows += [(1000, "", "empty", 0), (1001, "odd space one", "zz", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(df).collect()
    assert sorted(got) == sorted(mix_sources(df.repartition(5)).collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    text = {r[0]: (r[1] or "").encode() for r in rows}
    for r in got:
        assert r.size == len(text[r.doc_id].split())
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 0.5 + 1e-6 for s in sizes)
    assert sum(expected.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, None)], schema)).collect()] == [0]


def test_the_mixed_corpus_keeps_its_texts(spark):
    rows = [(i, f"text number {i}", "en", "ab"[i % 2], 13) for i in range(20)] + [(3, "same id", "de", "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    got = corpus_pipeline.mix(spark, docs, "")
    assert got.columns == [*docs.columns, "taken"]
    assert sorted(tuple(r)[:-1] for r in got.collect()) == sorted(rows)
