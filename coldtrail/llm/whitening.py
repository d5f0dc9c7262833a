"""Whitening of embeddings on their leading principal components.

The components are eigenvectors of the covariance matrix, found by the Jacobi-Davidson method.
The matrix itself is never built: Spark multiplies it with a few vectors at a time, in one
pass over the centred rows, and only these products reach the driver.  All unfinished
components share each pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.vectors import matrix, whole_vectors
from coldtrail.session import cut_lineage

INNER_STEPS = 5               # steps of the inner solver for each correction
PRECISION = 2.0 ** -48        # residuals relative to the largest eigenvalue that count as double precision
BLOCK_BYTES = 1 << 21
LIMIT = 2.0 ** 50             # larger entries do not fit the integer grid
Product = Callable[[np.ndarray], np.ndarray]


def _pack(batches):
    for batch in batches:
        x = matrix(batch.column(0))
        rows = max(1, BLOCK_BYTES // (8 * x.shape[1])) if len(x) else 1
        yield pa.RecordBatch.from_arrays([
            pa.array([x[i:i + rows].tobytes() for i in range(0, len(x), rows)], pa.binary())], ["block"])


class FitList:
    """The distinct rows that a whitening is fitted on, and sums over them."""

    def __init__(self, x: DataFrame):
        first = x.first()
        self.size = len(first[0]) if first else 0
        self.blocks = cut_lineage(x.distinct().mapInArrow(_pack, "block binary")).persist()
        counts = self.total(lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
        self.n, self.sums = (int(counts[-1]), counts[:-1]) if len(counts) else (0, counts)

    def total(self, part: Callable[[np.ndarray], np.ndarray], dtype: str = "double") -> np.ndarray:
        """The sum of ``part(rows)``, an array, over all blocks of rows."""
        size = self.size

        def partial(batches):
            total = None
            for batch in batches:
                for block in batch.column(0):
                    value = part(np.frombuffer(block.as_py(), np.int64).reshape(-1, size))
                    total = value if total is None else total + value
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                                 ["place", "value"])

        rows = (self.blocks.mapInArrow(partial, f"place int, value {dtype}").groupBy("place")
                .agg(F.sum("value").alias("value")).toArrow().sort_by("place"))
        return rows["value"].to_numpy()

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix times each column, in one pass over the rows."""
        n, sums = self.n, self.sums

        def part(x):
            centred = centre(x, n, sums)
            return centred.T @ (centred @ vectors)

        return self.total(part).reshape(vectors.shape) / n


def centre(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean.  The difference is taken between whole numbers, so nothing cancels."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(y) = right``, a symmetric system for each column, by
    ``steps`` steps of the minimal residual method."""
    def over(a, b):
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), over(right, np.broadcast_to(beta, right.shape))
    w_old, w, found = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, (c_old, c), (s_old, s) = beta, np.ones((2, len(beta))), np.zeros((2, len(beta)))
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        beta_next = np.linalg.norm(p, axis=0)
        turned = c * alpha - c_old * s * beta
        length = np.hypot(turned, beta_next)
        w_old, w = w, over(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w,
                           np.broadcast_to(length, v.shape))
        c_old, c, s_old, s = c, over(turned, length), s, over(beta_next, length)
        found = found + c * left * w
        left = -s * left
        v_old, v, beta = v, over(p, np.broadcast_to(beta_next, p.shape)), beta_next
    return found


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        u, size, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, size > 1e-10]
    return new


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric ``size`` x ``size`` matrix and their unit
    eigenvectors (columns), by the Jacobi-Davidson method.

    Each round takes the best approximations within the search space (Rayleigh-Ritz), locks
    those whose residual has reached double precision, and widens the space by corrections for the others.
    """
    width = min(size, wanted + 4)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    image = product(space)
    locked, best, stalled = np.empty((size, 0)), np.inf, 0
    while True:
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        turn = turn[:, ::-1]
        # The locked vectors stay in the space, so the order of all eigenvalues is known.
        space, image, values = space @ turn, image @ turn, values[::-1]
        residual = image[:, :wanted] - values[:wanted] * space[:, :wanted]
        error = np.linalg.norm(residual, axis=0)
        goal = PRECISION * max(abs(values[0]), 1e-300)
        # Close to the goal, rounding in the products may keep the residuals from falling further.
        stalled = stalled + 1 if best / 2 <= error.max() < 100 * goal else 0
        best = min(best, error.max())
        open_ones = np.flatnonzero(error > goal)
        locked = space[:, :wanted][:, error <= goal]
        if not len(open_ones) or stalled > 2:
            return values[:wanted], space[:, :wanted]
        if space.shape[1] > max(4 * width, 64) and space.shape[1] < size:
            space, image = space[:, :width], image[:, :width]          # restart from the best approximations
        near = np.column_stack([locked, space[:, open_ones]])
        shift = values[open_ones]

        def outside(y):
            return y - near @ (near.T @ y)

        def corrected(y):
            y = outside(y)
            return outside(product(y) - shift * y)

        steps = INNER_STEPS if space.shape[1] < size else 0
        new = _orthonormal(minres(corrected, -outside(residual[:, open_ones]), steps), space) if steps else space[:, :0]
        if new.shape[1]:
            space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
        else:                                                          # nothing left to add: only rounding remains
            space = np.linalg.qr(space)[0]
            image = product(space)


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of each row of ``vectors`` (``vec_id, embedding``) on up to
    ``components`` principal components, a row for each.

    Entries are first put on a grid of whole numbers, ``floor(scale * entry) + offset``.  Mean and
    covariance are those of the distinct grid vectors, so copies do not count.  Columns:

    * ``n``: distinct vectors; ``deviation``: the sum over dimensions of ``(n * x - sum)^2``, exact
      (null if it exceeds a 64-bit integer);
    * ``whitened``: the centred vector on the component, over the root of its eigenvalue;
    * ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the covariance of ``whitened`` is from the identity matrix.

    Rows take no part if their vector is null or empty, holds a null, a non-finite or an over-large
    entry, or has another length than most.  Repeated rows give repeated results.
    Components without variance (fewer distinct vectors than dimensions) are left out; a table
    without usable rows, or with one distinct vector, gives an empty result.  Other columns are ignored.
    """
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    rows = whole_vectors(vectors, scale, LIMIT, "vec_id").withColumn("x", F.transform("x", lambda c: c + F.lit(offset)))
    fit = FitList(rows.select("x"))
    n, sums = fit.n, fit.sums
    variance = fit.total(lambda x: np.array([(centre(x, n, sums) ** 2).sum()]))[0] / n if n else 0.0
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_eigenpairs(fit.covariance_times, fit.size, min(components, fit.size))
    real = values > values[0] * fit.size * 2.0 ** -50
    values, axes = values[real], axes[:, real]
    turn = axes / np.sqrt(values)

    def spread(x):
        white = centre(x, n, sums) @ turn
        return white.T @ white

    kept = len(values)
    identity_error = float(np.abs(fit.total(spread).reshape(kept, kept) / n - np.eye(kept)).max())
    fit.blocks.unpersist()

    def project(batches):
        for batch in batches:
            x = matrix(batch.column(1))
            if not len(x):
                continue
            white = centre(x, n, sums) @ turn
            total = ((x * float(n) - sums) ** 2).sum(axis=1)
            exact = ((x * n - sums) ** 2).sum(axis=1)
            size = white.size
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), kept)),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(size, n, np.int64)),
                 pa.array(np.repeat(exact, kept), mask=np.repeat(total > 2.0 ** 62, kept)),
                 pa.array(white.ravel()), pa.array(np.tile(values / variance, len(x))),
                 pa.array(np.full(size, identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
