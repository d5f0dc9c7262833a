import random

import numpy as np
import pytest
import xxhash

from coldtrail.llm import simhash
from coldtrail.llm.components import connected_components


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, max_bits):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if j < i and bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprints_and_groups_equal_plain_comparison(spark):
    rng = random.Random(3)
    vocabulary = ["de", "LA", "été", "x", "Öl", "word", "other"] + [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One two", "nbsp stays", "a\x1fb c"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "edit"
            texts.append("\n".join(words))
    texts += texts[5:20]
    ids = list(range(1000, 1000 + len(texts)))
    rng.shuffle(ids)
    rows = [(i, t, "x") for i, t in zip(ids, texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(prints, 2)
    assert all(len(r.fingerprint) == 16 for r in got.values())


@pytest.mark.parametrize("max_bits", [1, 2])
def test_tree_brings_every_close_pair_together(max_bits):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 4000).astype(np.uint64)
    near = points[:1500].copy()
    for _ in range(max_bits):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64)
    points = np.concatenate([points, near])
    tree = simhash.build_tree(points[::3], max_bits, 32)
    assert tree is not None
    met = set()
    for _, rows in simhash.leaves(tree, points, max_bits, np.arange(len(points))):
        inside = set(rows.tolist())
        met |= {i for i in range(1500) if i in inside and i + 4000 in inside}
    assert len(met) == 1500


def test_dense_ball_is_one_group():
    rng = np.random.default_rng(2)
    points = np.unique(np.uint64(1) << rng.integers(0, 64, 50).astype(np.uint64))
    assert (simhash.groups(points, 2) == 0).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (90, 2), (2, 90)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 40)}, 90: 2}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
