"""Hard negatives for contrastive training: rows of another label that score almost as high as
an anchor's positives.

All rows lie in a multiway hyperplane tree (GNAT).  A node has several split points, and each
row goes to the nearest one; for every split point the node knows how near and how far the rows
below each of its siblings are.  A search for rows with scores in some range is one for rows at
certain distances from the anchor: by the triangle inequality, a subtree goes unvisited
if no distance it may hold lies in that ring.  Leaves are searched exactly, so the result is that
of comparing each anchor with every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.llm.vectors import matrix, whole_vectors
from coldtrail.session import cut_lineage

SAMPLE_ROWS = 4_096      # most rows that split points are chosen from; every row is put in the tree
WAYS = 8                 # split points of a node
LEAF_ROWS = 16_384       # rows that a task compares at once; larger leaves are searched in parts
ANCHORS = 128            # anchors that a task compares at once
LIMIT = 2.0 ** 20        # larger scaled entries take no part: scores would not be exact
INFINITE = 1 << 60


@dataclass(frozen=True)
class Node:
    """Split points (a row each) and what they lead to: a node's number, or ``~leaf``."""
    points: np.ndarray
    children: tuple[int, ...]


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(squares, 0))


def _spread_out(sample: np.ndarray, ways: int) -> np.ndarray:
    """Up to ``ways`` different rows, each the farthest from those before it."""
    chosen, nearest = [0], _distances(sample, sample[:1])[:, 0]
    while len(chosen) < ways and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class Tree:
    """A hyperplane tree grown on a sample, each leaf with ``leaf_size`` rows of it or fewer."""

    def __init__(self, sample: np.ndarray, leaf_size: float, ways: int = WAYS):
        self.nodes: list[Node] = []
        self.leaves = 0
        # By node and place of a child: the least and the greatest distance of its rows from each
        # split point, and the range of their squared lengths.
        self.ranges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        if self._grow(sample, leaf_size, ways) < 0:
            self.nodes = [Node(sample[:1], (~0,))]

    def _grow(self, sample: np.ndarray, leaf_size: float, ways: int) -> int:
        points = _spread_out(sample, ways) if len(sample) > leaf_size else sample[:1]
        if len(points) == 1:
            self.leaves += 1
            return -self.leaves
        at = len(self.nodes)
        self.nodes.append(Node(points, ()))
        nearest = _distances(sample, points).argmin(axis=1)
        self.nodes[at] = Node(points, tuple(self._grow(sample[nearest == i], leaf_size, ways) for i in range(len(points))))
        return at

    def descend(self, x: np.ndarray):
        """For each node on the way: its number, the rows that reach it, their distances from its
        split points, and the place of the nearest one."""
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            at, rows = waiting.pop()
            if len(rows):
                far = _distances(x[rows], self.nodes[at].points)
                nearest = far.argmin(axis=1)
                yield at, rows, far, nearest
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.nodes[at].children) if child >= 0]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(x), np.int32)
        for at, rows, _, nearest in self.descend(x):
            children = np.array(self.nodes[at].children)[nearest]
            leaf[rows[children < 0]] = ~children[children < 0]
        return leaf

    def leaves_for(self, x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Which leaves may hold a row whose score with each row of ``x`` lies in one of its ranges
        ``lo`` to ``hi`` (a column for each range; none where ``lo > hi``)."""
        found, size = np.zeros((len(x), self.leaves), bool), (x ** 2).sum(axis=1)[:, None]
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            at, rows = waiting.pop()
            far = _distances(x[rows], self.nodes[at].points)
            for i, child in enumerate(self.nodes[at].children):
                if (at, i) not in self.ranges:       # no row went there
                    continue
                least, most, (shortest, longest) = self.ranges[at, i]
                slack = 1e-6 * (1 + far.max(initial=0) + most.max())
                nearest = np.maximum(far - most, least - far).max(axis=1)[:, None] - slack
                farthest = (far + most).min(axis=1)[:, None] + slack
                ring_start = np.sqrt(np.maximum(size[rows] + shortest - 2.0 * hi[rows], 0))
                ring_end = np.sqrt(np.maximum(size[rows] + longest - 2.0 * lo[rows], 0))
                possible = (size[rows] + longest >= 2.0 * lo[rows]) & (lo[rows] <= hi[rows])
                alive = rows[(possible & (nearest <= ring_end) & (farthest >= ring_start)).any(axis=1)]
                if child < 0:
                    found[alive, ~child] = True
                elif len(alive):
                    waiting.append((child, alive))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return matrix(column).astype(float)


def _top(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores; of equal ones the first."""
    if len(places) <= k:
        return places
    least = np.partition(scores[places], -k)[-k]
    above = places[scores[places] > least]
    return np.concatenate([above, places[scores[places] == least][:k - len(above)]])


class VectorIndex:
    """Rows ``vec_id, label, x`` (whole numbers) in a tree, ready for searches by score."""

    def __init__(self, rows: DataFrame, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS):
        self.rows = rows
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vec_id", "label", "x").toArrow()
        self.sample = _matrix(sample["x"].combine_chunks()) if len(sample) else np.zeros((1, 1))
        self.sample_ids, once = np.unique(sample["vec_id"].to_numpy(), return_index=True)
        self.sample, self.sample_labels = self.sample[once] if len(once) else self.sample, sample["label"].to_numpy()[once]
        self.tree = Tree(self.sample, leaf_rows * len(self.sample) / max(rows.count(), 1))
        sizes = self._measure()
        # A leaf is searched in parts of a bounded size, also if all its rows are equal.
        self.parts = np.array([max(1, -(-sizes.get(leaf, 0) // leaf_rows)) for leaf in range(self.tree.leaves)])
        self.placed = cut_lineage(self._placed())

    def _measure(self) -> dict[int, int]:
        """Fill in the tree's ranges from all rows; returns the rows of each leaf."""
        tree = self.tree

        def measure(batches):
            for batch in batches:
                x = _matrix(batch.column(0))
                found = []
                for at, rows, far, nearest in tree.descend(x):
                    far = np.column_stack([far, (x[rows] ** 2).sum(axis=1)])
                    for i in np.unique(nearest):
                        below = far[nearest == i]
                        found += [(at, int(i), j, float(lo), float(hi), len(below))
                                  for j, (lo, hi) in enumerate(zip(below.min(axis=0), below.max(axis=0)))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                     ["node", "child", "point", "lo", "hi", "rows"])

        ranges = (self.rows.select("x").mapInArrow(measure, "node long, child long, point long, lo double, hi double, rows long")
                  .groupBy("node", "child", "point").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("rows").alias("rows"))
                  .orderBy("node", "child", "point").collect())
        sizes, by_child = {}, {}
        for r in ranges:
            by_child.setdefault((r.node, r.child), []).append((r.lo, r.hi))
            if tree.nodes[r.node].children[r.child] < 0:
                sizes[~tree.nodes[r.node].children[r.child]] = r.rows
        for key, pairs in by_child.items():
            lo, hi = np.array(pairs).T
            tree.ranges[key] = lo[:-1], hi[:-1], np.array([lo[-1], hi[-1]])
        return sizes

    def _placed(self) -> DataFrame:
        tree, parts = self.tree, self.parts
        first = np.concatenate([[0], np.cumsum(parts)[:-1]])

        def place(batches):
            for batch in batches:
                leaf = tree.leaf_of(_matrix(batch.column(2)))
                part = np.mod(batch.column(3).to_numpy(), parts[leaf]) + first[leaf]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(part.astype(np.int32))],
                                                 ["vec_id", "label", "x", "part"])

        return self.rows.select("vec_id", "label", "x", F.xxhash64("vec_id").alias("h")).mapInArrow(
            place, "vec_id long, label int, x array<int>, part int")

    def search(self, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """For each query and each of its score ranges, the ``k`` best rows of the same or of
        another label: ``anchor_id, want, found_id, score, place`` (from 1).

        ``queries`` has ``vec_id, label, x`` and ``wants``, an array of ``(want, lo, hi)``.
        """
        tree, parts = self.tree, self.parts
        first = np.concatenate([[0], np.cumsum(parts)[:-1]])

        def route(batches):
            """The parts that a query must visit."""
            for batch in batches:
                x, wants = _matrix(batch.column(0)), batch.column(1).to_pylist()
                width = max(map(len, wants), default=0)
                lo, hi = np.full((len(x), max(width, 1)), INFINITE), np.full((len(x), max(width, 1)), -INFINITE)
                for i, ranges in enumerate(wants):
                    for j, r in enumerate(ranges):
                        lo[i, j], hi[i, j] = r["lo"], r["hi"]
                leaves = tree.leaves_for(x, lo, hi)
                found = [np.concatenate([np.empty(0, int), *[np.arange(first[i], first[i] + parts[i])
                                                             for i in np.flatnonzero(row)]]) for row in leaves]
                yield pa.RecordBatch.from_arrays([*batch.columns[2:], batch.column(0), batch.column(1),
                                                  pa.array(found, pa.list_(pa.int32()))],
                                                 ["vec_id", "label", "x", "wants", "parts"])

        wants = "array<struct<want: bigint, lo: bigint, hi: bigint>>"
        routed = queries.select("x", "wants", "vec_id", "label").mapInArrow(
            route, f"vec_id long, label int, x array<int>, wants {wants}, parts array<int>")
        # The rows of a part come first, by id, then the queries that visit it.
        visits = (self.placed.select("part", F.lit(0).alias("turn"), "vec_id", "label", "x", F.lit(None).cast(wants).alias("wants"))
                  .unionByName(routed.select(F.explode("parts").alias("part"), F.lit(1).alias("turn"), "vec_id", "label", "x", "wants"))
                  .repartition("part").sortWithinPartitions("part", "turn", "vec_id"))

        def compare(batches):
            part, rows = None, None
            for batch in batches:
                numbers, turns = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(turns) != 0)) + 1
                for start, stop in zip([0, *cuts], [*cuts, len(numbers)]):
                    some = batch.slice(start, stop - start)
                    if turns[start] == 0:
                        if part != numbers[start]:
                            part, rows = numbers[start], _Rows()
                        rows.add(some)
                    elif part == numbers[start]:          # else the part has no rows
                        for at in range(0, some.num_rows, ANCHORS):
                            yield from rows.best(some.slice(at, ANCHORS), same_label, k)

        found = visits.mapInArrow(compare, "anchor_id long, want long, found_id long, score long")
        best = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "found_id")
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


class _Rows:
    """The rows of one part, in order of their ids."""

    def __init__(self):
        self.batches, self.table = [], None

    def add(self, batch):
        self.batches.append(batch)

    def best(self, anchors, same_label: bool, k: int):
        if self.table is None:
            ids, labels, x = (np.concatenate([f(b.column(c)) for b in self.batches]) for c, f in
                              ((2, pa.Array.to_numpy), (3, pa.Array.to_numpy), (4, _matrix)))
            once = np.append(True, np.diff(ids) != 0)                 # a repeated row counts once
            self.table, self.batches = (ids[once], labels[once], x[once]), []
        ids, labels, x = self.table
        scores = np.rint(_matrix(anchors.column(4)) @ x.T).astype(np.int64)
        found = []
        for i, (anchor, label, wants) in enumerate(zip(anchors.column(2).to_pylist(), anchors.column(3).to_pylist(),
                                                       anchors.column(5).to_pylist())):
            s = scores[i]
            lo, hi = min(w["lo"] for w in wants), max(w["hi"] for w in wants)
            near = np.flatnonzero((s >= lo) & (s <= hi) & ((labels == label) == same_label) & (ids != anchor))
            for w in wants:
                top = _top(s, near[(s[near] >= w["lo"]) & (s[near] <= w["hi"])], k)
                found.append((np.full(len(top), anchor), np.full(len(top), w["want"]), ids[top], s[top]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                             ["anchor_id", "want", "found_id", "score"])


def _range(want: Column, lo: Column, hi: Column) -> Column:
    return F.struct(want.cast("long").alias("want"), lo.cast("long").alias("lo"), hi.cast("long").alias("hi"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5, scale: int = 256,
                   least_pct: int = 80, most_pct: int = 100, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, embedding, label``) where ``is_anchor`` holds.

    The score of two rows is the inner product of their vectors ``floor(scale * entry)``.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each of them, the best
    ``negatives`` rows of other labels count whose score is ``least_pct`` to ``most_pct`` percent of
    the positive's.  Equal scores rank by the smaller ``vec_id``.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows take no part if their label or vector is null, or the vector is empty, holds a null, a non-finite or an
    over-large entry, or has another length than most.  Repeated rows count once.  Positives without such
    negatives, and anchors without positives, give no row; an empty table gives an empty
    result.  Other columns are ignored.
    """
    rows = whole_vectors(
        vectors.select("vec_id", F.col("label").cast("int").alias("label"), "embedding", is_anchor.alias("is_anchor")).where(
            "label is not null"), scale, LIMIT, "vec_id", "label", "is_anchor").withColumn("x", F.col("x").cast("array<int>"))
    index = VectorIndex(rows, leaf_rows)
    anchors = rows.where("is_anchor").drop("is_anchor").dropDuplicates(["vec_id"])

    # The sample alone has this many positives already: scores below theirs need no search.
    sample, ids, labels = index.sample, index.sample_ids, index.sample_labels

    def with_bound(batches):
        for batch in batches:
            bounds = []
            for at in range(0, batch.num_rows, ANCHORS):
                some = batch.slice(at, ANCHORS)
                scores = _matrix(some.column(2)) @ sample.T
                for s, anchor, label in zip(scores, some.column(0).to_pylist(), some.column(1).to_pylist()):
                    s = s[(labels == label) & (ids != anchor)]
                    bounds.append(int(np.rint(np.partition(s, -positives)[-positives])) if len(s) >= positives else -INFINITE)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds, pa.int64())], ["vec_id", "label", "x", "bound"])

    bounded = anchors.mapInArrow(with_bound, "vec_id long, label int, x array<int>, bound long")
    wanted = bounded.withColumn("wants", F.array(_range(F.lit(0), F.col("bound"), F.lit(INFINITE))))
    found = cut_lineage(index.search(wanted, True, positives).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))

    score = F.col("positive_score")
    ranges = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(_range(
        F.col("positive_id"), F.ceil(score * least_pct / 100), F.floor(score * most_pct / 100))).alias("wants"))
    hard = index.search(anchors.join(ranges, "vec_id"), False, negatives)
    return (hard.withColumnRenamed("want", "positive_id").join(found, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
