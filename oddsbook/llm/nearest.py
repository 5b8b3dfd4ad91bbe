"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on random lines, and each line keeps its sorted
array of projections.  A query opens a window around its own projection on
every line and widens all windows together.  A vector that lies in enough
windows is verified with its true distance.  The search ends when the
windows are so wide that a nearer vector would almost surely have been
verified.  Vectors and queries meet in blocks, so that no task holds all of
either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 80
COLLISIONS = 0.6  # share of windows that a vector must lie in to be verified
# Half a window over a distance at which a vector lies in three quarters of
# all windows: with 80 lines, three deviations above the needed share.
REACH = 1.15
WIDEN = 1.4
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 2_000


class ProjectionIndex:
    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        self.vectors = vectors
        self.squares = (vectors ** 2).sum(axis=1)
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        self.sorted = np.ascontiguousarray((vectors @ self.axes).T)
        # Each vector's rank on each line: a window is a range of ranks.
        self.ranks = np.empty(self.sorted.shape, np.min_scalar_type(len(vectors)))
        for places, ranks in zip(self.sorted, self.ranks):
            order = np.argsort(places)
            ranks[order] = np.arange(len(order))
            places[:] = places[order]
        self.last_step = 0

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``k`` nearest vectors found, nearest
        first and ties by id, without those whose id is ``own``."""
        centre = query @ self.axes
        sample = self.sorted[:, ::max(1, len(ids) // 64)]
        first = max(float(np.median(np.abs(sample - centre[:, None]))) / 50, 1e-12)
        others = ids != own

        def widened(step: int) -> tuple[bool, float, np.ndarray, np.ndarray]:
            """Whether the search ends at this step, how wide windows must be to
            end it, and the nearest vectors in them."""
            half = first * WIDEN ** step
            met = np.flatnonzero((self.collisions(centre, half) >= COLLISIONS * len(self.ranks)) & others)
            best, distance = self.verify(query, k, met, ids)
            needed = REACH * distance[-1] if len(distance) == k else np.inf
            return half >= needed or len(met) == others.sum(), needed, best, distance

        # Wider windows hold all that narrower ones do, so the first step that
        # ends the search can be looked for from any step.  Queries end at much
        # the same one: begin at the last query's.
        step = self.last_step
        ended, needed, best, distance = widened(step)
        while not ended:
            step += 1
            ended, needed, best, distance = widened(step)
        # Narrower windows need at least the same width to end it.
        while step > 0 and first * WIDEN ** (step - 1) >= needed:
            ended, needed, *found = widened(step - 1)
            if not ended:
                break
            step -= 1
            best, distance = found
        self.last_step = step
        return best, distance

    def collisions(self, centre: np.ndarray, half: float) -> np.ndarray:
        """In how many lines' windows, ``half`` to each side of ``centre``, every vector lies."""
        low = [places.searchsorted(c - half, side="left") for places, c in zip(self.sorted, centre)]
        high = [places.searchsorted(c + half, side="right") for places, c in zip(self.sorted, centre)]
        low, high = (np.array(ends, self.ranks.dtype)[:, None] for ends in (low, high))
        return ((self.ranks >= low) & (self.ranks < high)).sum(axis=0, dtype=np.min_scalar_type(len(self.ranks)))

    def verify(self, query: np.ndarray, k: int, met: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest of the vectors ``met``, by true distance."""
        if len(met) > k:
            # A matrix product is quick but rounds: it only rules out vectors
            # that are farther than the k-th by more than it can be wrong.
            rough = self.squares[met] - 2 * (self.vectors[met] @ query)
            error = 8 * len(query) * np.finfo(float).eps * (self.squares.max() + query @ query)
            met = met[~(rough > np.partition(rough, k - 1)[k - 1] + error)]
        distance = np.sqrt(((self.vectors[met] - query) ** 2).sum(axis=1))
        met, distance = met[np.isfinite(distance)], distance[np.isfinite(distance)]
        best = np.lexsort((ids[met], distance))[:k]
        return met[best], distance[best]


def usable(column: str):
    """Vectors without null or non-finite components and not all zero."""
    v = F.col(column)
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & good & F.exists(v, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([c.flatten() for c in column.chunks]).to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def _one_per_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows with the same id, the one with the smallest vector."""
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"])
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort((*vectors.T[::-1], ids))
    first = np.unique(ids[order], return_index=True)[1]
    return ids[order[first]], vectors[order[first]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest vectors of every query.

    The score is the Euclidean distance in double precision.  Ties go to the
    smaller id, and a vector with the query's id is no neighbour.  Null, zero
    and non-finite vectors take no part; only vectors of equal length meet.
    Repeated rows count once; of different vectors with one id, the smallest
    counts.  An empty table has no neighbours.
    """
    def clean(df: DataFrame) -> DataFrame:
        # Floats are half the size to shuffle; the search turns them into doubles.
        floats = df.schema[vector_col].dataType.simpleString() == "array<float>"
        v = F.col(vector_col) if floats else F.col(vector_col).cast("array<double>")
        return df.filter(F.col(id_col).isNotNull() & usable(vector_col)).select(
            F.col(id_col).cast("bigint").alias("id"), v.alias("v"),
            F.size(vector_col).alias("length"))

    vectors, queries = clean(vectors), clean(queries)
    blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    key = ["length", "block", "query_block"]
    left = (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<bigint>"))))
    right = (queries.withColumn("query_block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if rows.num_rows and wanted.num_rows:
            # Rows with the same id always share a block.
            ids, known = _one_per_id(rows)
            index = ProjectionIndex(known)
            for own, query in zip(*_one_per_id(wanted)):
                at, distance = index.search(query, k, ids, own)
                out.append((np.full(len(at), own), ids[at], distance))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    found = (left.groupBy(*key).cogroup(right.groupBy(*key))
             .applyInArrow(search, "query_id bigint, id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
