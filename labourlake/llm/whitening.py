"""Whitens embeddings by their principal components.

Vectors are rounded down to a grid, so that sums over them are exact and
equal ones count once. The scatter matrix of the centred vectors is factored
by a pivoted Cholesky decomposition. One-sided Jacobi rotations then make the
factor's columns orthogonal: their squared norms are the eigenvalues, and the
columns at length one the components. Only sums over all vectors reach the
driver; their size depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import stored

# Grid steps in one unit of a vector's entries.
GRID = 256

HALF = 32  # bits; sums of high and low halves don't overflow


@dataclass
class Whitening:
    """What is learnt from a table of vectors."""

    n: int  # distinct vectors
    sums: list[int]  # per dimension, over the distinct vectors
    eigenvalues: np.ndarray  # of the components, falling
    components: np.ndarray  # one per row, of length one
    explained: np.ndarray  # each component's share of the variance
    identity_error: float = 0.0  # how far the whitened vectors' covariance is from the identity

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([float(Fraction(s, self.n)) for s in self.sums])

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact sum of ``(n * x - sums) ** 2`` per row, and where it exceeds 64 bits."""
        # Overflows on the way cancel out: sums and products are right modulo 2 ** 64.
        scaled = x.astype(np.uint64) * np.uint64(self.n % 2**64) - np.array([s % 2**64 for s in self.sums], np.uint64)
        size = ((self.centred(x) * self.n) ** 2).sum(axis=1)
        return (scaled * scaled).sum(axis=1, dtype=np.uint64).astype(np.int64), size >= 2.0**63


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, x``: the vectors that have no null or non-finite entry, in steps of the grid."""
    vector = F.col(vector_col)
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID))
    return vectors.filter(vector.isNotNull() & (F.size(vector) > 0) & whole).select(F.col(id_col).alias("vec_id"), steps.alias("x"))


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one length, as a matrix."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def exact_sums(grid: DataFrame) -> list[int]:
    """The sum of each dimension, without overflow."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = rows_of(batch)
                columns = np.arange(x.shape[1]), (x >> HALF).sum(axis=0), (x & (2**HALF - 1)).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "high", "low"])

    halves = grid.mapInArrow(added, "place long, high long, low long").groupBy("place")
    total = halves.agg(*[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low")])
    return [(int(r["high"]) << HALF) + int(r["low"]) for r in total.orderBy("place").collect()]


def scatter(grid: DataFrame, centre: Whitening) -> np.ndarray:
    """The sum of each centred vector's outer product with itself."""
    d = len(centre.sums)
    upper = np.triu_indices(d)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            x = centre.centred(rows_of(batch)) if batch.num_rows else np.zeros((0, d))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*upper, total[upper])], ["i", "j", "value"])

    found = np.zeros((d, d))
    for row in grid.mapInArrow(multiplied, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        found[row[0], row[1]] = found[row[1], row[0]] = row[2]
    return found


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A matrix ``f`` with ``f @ f.T == matrix`` and as many columns as the matrix has rank.

    It is triangular but for the order of its rows.
    """
    left = np.diag(matrix).copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0.0)
    columns = np.zeros((len(left), 0))
    while columns.shape[1] < len(left) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0  # rows of earlier pivots
        columns = np.column_stack((columns, column))
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return columns


def orthogonal_columns(columns: np.ndarray) -> np.ndarray:
    """``columns`` turned in pairs until each is orthogonal to all others."""
    columns = columns.copy()
    n = columns.shape[1]
    order = np.arange(n + n % 2)  # an odd column rests in each round
    turned = len(order) > 1
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            pairs = np.stack((order[: len(order) // 2], order[::-1][: len(order) // 2]))
            p, q = pairs[:, (pairs < n).all(axis=0)]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skewed = np.abs(ab) > 4 * len(columns) * np.finfo(float).eps * np.sqrt(aa * bb)
            if skewed.any():
                turned = True
                ratio = (bb - aa) / (2 * np.where(skewed, ab, 1))
                tangent = np.where(skewed, np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, p], columns[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate((order[:1], np.roll(order[1:], 1)))
    return columns


def learn_whitening(grid: DataFrame, n_components: int) -> Whitening | None:
    """The components with the most variance over the distinct vectors of ``grid``; None without vectors."""
    distinct = stored(grid.select("x").distinct(), "grid")
    n = distinct.count()
    if not n:
        return None
    found = Whitening(n, exact_sums(distinct), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    matrix = scatter(distinct, found)
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    norms = np.linalg.norm(columns, axis=0)
    chosen = np.argsort(-norms, kind="stable")[:n_components]
    found.components = (columns[:, chosen] / norms[chosen]).T
    found.eigenvalues = norms[chosen] ** 2 / n
    found.explained = norms[chosen] ** 2 / max(np.trace(matrix), np.finfo(float).tiny)
    if len(chosen):
        found.identity_error = identity_error(distinct, found)
    return found


def identity_error(grid: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity matrix."""
    names = [f"w{i}" for i in range(len(model.eigenvalues))]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(w) for w in model.whitened(rows_of(batch)).T.copy()], names)

    whitened = grid.mapInArrow(projected, ", ".join(f"{name} double" for name in names))
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    row = whitened.agg(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_components: int = 4) -> DataFrame:
    """Each vector on the components with the most variance, scaled to variance one.

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out. All others must have one length. Repeated vectors count once when components are
    learnt, but every row is returned. Components without variance are not
    returned, so a table of equal vectors gives no row, like an empty one. Ids
    may be null or repeat; other columns are ignored.

    Returns one row per vector and component: ``vec_id, component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (the sum of
    ``(n * x - sums) ** 2`` over the dimensions, null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).
    """
    grid = on_grid(vectors, id_col, vector_col)
    kind = grid.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = learn_whitening(grid, n_components)
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.eigenvalues)
        for batch in batches:
            if batch.num_rows:
                x = rows_of(batch)
                rows = np.repeat(np.arange(len(x)), k)
                deviation, too_large = model.deviation(x)
                columns = [
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), model.n)),
                    pa.array(deviation[rows], mask=too_large[rows]),
                    pa.array(model.whitened(x).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(rows), model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in schema.split(", ")])

    return grid.mapInArrow(projected, schema)
