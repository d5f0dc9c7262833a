import numpy as np
import pytest
from pyspark.sql import functions as F

from coldtrail.llm.hard_negatives import Tree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def plain(rows):
    """Every anchor compared with every row."""
    rows = sorted({i: (i, e, label) for i, e, label in rows}.values())
    x = np.floor(256 * np.array([e for _, e, _ in rows], np.float32).astype(float))
    found = set()
    for (anchor, _, label), scores in zip(rows, (x @ x.T).astype(int).tolist()):
        if anchor % 10:
            continue
        best = sorted((-s, i, other) for s, (i, _, other) in zip(scores, rows) if i != anchor)
        for positive, p, _ in [b for b in best if b[2] == label][:5]:
            near = [b for b in best if b[2] != label and 80 * -positive <= 100 * -b[0] <= 100 * -positive]
            found |= {(anchor, p, k, i, -positive, -s) for k, (s, i, _) in enumerate(near[:5], 1)}
    return found


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "own", "columns") for r in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("leaf_rows", [30, 10_000])
def test_equals_comparing_every_row(spark, leaf_rows):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((9, 8)) * 2
    data = centres[rng.integers(0, 9, 500)] + rng.standard_normal((500, 8)) * 0.3
    data[100:300] = data[100]                                      # a third and more are equal: many ties
    rows = [(i, [float(np.float32(v)) for v in row], int(rng.integers(0, 4))) for i, row in enumerate(data)]
    odd = [(9000, None, 1), (9010, rows[0][1], None), (9020, [None] * 8, 1), (9030, [float("nan")] * 8, 2),
           (9040, [float("inf")] * 8, 2), (9050, [1.0], 2), (9060, [], 2), (9070, [1e30] * 8, 1)]
    assert mined(spark, rows + odd + rows[:50], leaf_rows=leaf_rows) == plain(rows)


def test_few_rows(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, [1.0], 1)]) == set()
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 2)]) == set()             # no positive
    assert mined(spark, [(0, [1.0], 1), (1, [-1.0], 1), (2, [-0.9], 2)]) == set()   # a positive below zero has no range
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.8], 2), (3, [0.79], 2)]) == set()
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.81], 2), (3, [1.01], 2)]) == {(0, 1, 1, 2, 65536, 52992)}


def test_pruning_loses_no_row_and_skips_far_subtrees():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 3)) * 40
    x = np.floor(centres[rng.integers(0, 6, 2000)] * 10 + rng.standard_normal((2000, 3)) * 10)
    tree = Tree(x[:300], 20)
    for at, rows, far, nearest in tree.descend(x):
        far = np.column_stack([far, (x[rows] ** 2).sum(axis=1)])
        for i in np.unique(nearest):
            below = far[nearest == i]
            tree.ranges[at, int(i)] = below.min(0)[:-1], below.max(0)[:-1], np.array([below[:, -1].min(), below[:, -1].max()])
    leaf, scores = tree.leaf_of(x), x[:50] @ x.T
    hi = np.sort(scores)[:, -1:]
    lo = np.sort(scores)[:, -20:-19]
    visited = tree.leaves_for(x[:50], lo, hi)
    for i in range(50):
        assert visited[i, leaf[(scores[i] >= lo[i]) & (scores[i] <= hi[i])]].all()
    assert visited.mean() < 0.7
