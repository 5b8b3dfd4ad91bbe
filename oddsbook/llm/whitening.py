"""Whitening of embeddings: uncorrelated components of unit variance.

``fit`` adds up the vectors and then their scatter about the mean, each in one
pass over the table, and finds the principal components from the scatter alone:
a Cholesky factorisation with pivoting gives a triangular factor, and plane
rotations make that factor's columns orthogonal (one-sided Jacobi).  The
columns' squared lengths are then the eigenvalues and their directions the
components.  The scatter matrix is never squared or diagonalised itself, so
small eigenvalues stay accurate.  Only the matrix, whose size depends on the
vectors' width and not on their number, reaches the driver.

Entries are whole numbers (fixed-point values), which makes sums, means and
deviations exact whatever the partitioning.

A vector takes part if it has no null entry and the table's most frequent
width (the larger one of equally frequent widths); others have no result.  A
repeated row counts each time.  Without vectors, or if all are equal, there
are no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ENTRIES = 4_000_000  # most entries of vectors handled at once


@dataclass
class Whitening:
    """Means and components of the vectors that were fitted."""

    n: int
    sums: list[int]
    components: np.ndarray   # one column per component
    variances: np.ndarray    # along the components, falling
    explained: np.ndarray    # share of all variance

    def numerators(self, rows: np.ndarray) -> np.ndarray:
        """``n * x - sum`` for every entry, exactly."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        away = rows - whole
        if self.n * (int(np.abs(away).max(initial=0)) + 1) >= 1 << 62:
            away, rest = away.astype(object), rest.astype(object)
        return away * self.n - rest

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.numerators(rows) / self.n).astype(float)

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T == matrix``, triangular up to the order of
    its rows.  It has one column per dimension that the others do not explain."""
    size = len(matrix)
    factor, left, order = np.zeros((size, size)), matrix.diagonal().copy(), np.arange(size)
    least = size * np.finfo(float).eps * left.max(initial=0)
    for k in range(size):
        best = k + int(np.argmax(left[order[k:]]))
        order[[k, best]] = order[[best, k]]
        pivot, rest = order[k], order[k + 1:]
        if left[pivot] <= least:
            return factor[:, :k]
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[rest, k] = (matrix[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.  Every round turns
    disjoint pairs at once; each pair meets once in a sweep."""
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    ring, close = np.arange(len(columns)), max(1e-14, columns.size ** 0.5 * np.finfo(float).eps)
    turned = len(columns) > 1
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            one, two = ring[:len(ring) // 2], ring[len(ring) // 2:][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skew = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if skew.any():
                turned = turned or bool((np.abs(ab) > close * np.sqrt(aa * bb)).any())
                half = (bb - aa)[skew] / (2 * ab[skew])
                tangent = np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1, half))
                cosine = 1 / np.hypot(1, tangent)[:, None]
                sine = cosine * tangent[:, None]
                columns[one[skew]] = cosine * a[skew] - sine * b[skew]
                columns[two[skew]] = sine * a[skew] + cosine * b[skew]
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
    return columns.T


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix above zero, falling, and their unit
    eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns ** 2).sum(0))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order] ** 2, columns[:, order] / lengths[order]


def _rows(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of vectors of one width, and the vectors as the rows of an array."""
    for batch in batches:
        step = max(1, BATCH_ENTRIES // max(1, width or 1))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(part.num_rows, -1)


def _valid(vectors: DataFrame, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<bigint>")
    return vectors.filter(F.size(vector_col) > 0).filter(~F.exists(vector, lambda x: x.isNull()))


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and sums of the vectors of the most frequent width."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            column = batch.column(0)
            widths = column.value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                own = column.filter(pa.array(widths == width)).flatten().to_numpy().reshape(-1, width)
                n, sums = totals.get(width, (0, np.zeros(width, np.int64)))
                totals[width] = n + len(own), sums + own.sum(0)
        for width, (n, sums) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(width, width)), pa.array(np.arange(width)), pa.array(np.full(width, n)),
                 pa.array(sums)], names=["width", "at", "n", "total"])

    parts = vectors.mapInArrow(run, "width bigint, at bigint, n bigint, total bigint")
    totals = parts.groupBy("width", "at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    best = (totals.groupBy("width")
            .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "total"))).alias("sums"))
            .orderBy(F.desc("n"), F.desc("width")).first())
    return (best.n, [int(r.total) for r in best.sums]) if best else (0, [])


def _scatter(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all vectors ``x`` of the outer product of ``change(x)`` with itself."""
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, rows in _rows(batches, width):
            own = change(rows)
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])],
                                         names=["a", "b", "total"])

    out = np.zeros((width, width))
    for r in (vectors.mapInArrow(run, "a bigint, b bigint, total double")
              .groupBy("a", "b").agg(F.sum("total").alias("total")).toLocalIterator()):
        out[r.a, r.b] = out[r.b, r.a] = r.total
    return out


def fit(vectors: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening:
    """Means and the leading components of the vectors."""
    own = _valid(vectors, vector_col).select(F.col(vector_col).cast("array<bigint>").alias("vector"))
    n, sums = _sums(own)
    found = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    if n:
        scatter = _scatter(own.filter(F.size("vector") == len(sums)), found.centred, len(sums))
        values, directions = principal_components(scatter)
        found.components, found.variances = directions[:, :components], values[:components] / n
        found.explained = values[:components] / np.trace(scatter) if len(values) else values
    return found


def apply(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(id, deviation, whitened)`` of every vector that can take part.

    ``deviation`` is the sum over dimensions of ``(n * x - sum)**2``, exact, or
    null where that is too large for a long; ``whitened`` has one value per
    component.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _rows(batches, len(model.sums)):
            apart = model.numerators(rows)
            if apart.dtype == object or float(np.abs(apart).max(initial=0)) ** 2 * len(model.sums) >= 2.0 ** 62:
                squares = [int(x) for x in (apart.astype(object) ** 2).sum(1)]
                deviation = pa.array([x if x < 1 << 63 else None for x in squares], pa.int64())
            else:
                deviation = pa.array((apart * apart).sum(1))
            whitened = model.whiten(rows)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), deviation, pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))],
                names=["id", "deviation", "whitened"])

    own = _valid(vectors, vector_col).filter(F.size(vector_col) == len(model.sums)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    id_type = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(run, f"id {id_type}, deviation bigint, whitened array<double>").withColumnRenamed("id", id_col)


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> float:
    """Largest difference between the whitened vectors' covariance and the
    identity, measured over all fitted vectors.  Their exact mean is zero,
    because whitening starts from exactly centred values."""
    size = len(model.variances)
    if not size:
        return 0.0
    own = _valid(vectors, vector_col).filter(F.size(vector_col) == len(model.sums)).select(
        F.col(vector_col).cast("array<bigint>").alias("vector"))
    return float(np.abs(_scatter(own, model.whiten, size) / model.n - np.eye(size)).max())
