"""Centroid clustering of vectors by a bisector tournament, in whole numbers.

Components become integers, so that sums, centroids and distances are exact and
no order of rows or tasks can change a result.  For every pair of centroids the
plane halfway between them is computed once, as a normal and a threshold.  A
vector starts with centroid 0 and meets each other one in turn; the side of the
plane on which it lies says who stays, and on the plane itself the smaller
number does.  Only the distance to the last one standing is ever computed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.session import reliable

# Rows that meet the centroids in one piece, to bound the memory of a task.
PIECE = 8192


def whole_vectors(lists: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and these as rows of integers floor(scale * x).

    A vector is usable if it has ``dims`` components, all finite, and none so
    large that a squared distance would not fit 64 bits.
    """
    at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(lists), dims), False).to_numpy(zero_copy_only=False))
    values = pc.list_flatten(lists.take(pa.array(at))).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.floor(values * scale)
        fine = (np.abs(values) <= math.isqrt((1 << 63) // (5 * dims))).all(1)
    return at[fine], values[fine].astype(np.int64)


@dataclass
class Centroids:
    """Centroids with the planes between them: a vector x is nearer to b than to a where normal[a, b] · x > threshold[a, b]."""

    points: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(cls, points: list[list[int]]) -> Centroids:
        at = np.array(points, np.int64)
        squares = (at * at).sum(1)
        return cls(at, 2 * (at[None] - at[:, None]), squares[None] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one on ties, and the squared distance to it."""
        best = np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), PIECE):
            piece, leader = vectors[start:start + PIECE], best[start:start + PIECE]
            for rival in range(1, len(self.points)):
                side = np.einsum("nd,nd->n", piece, self.normals[leader, rival]) - self.thresholds[leader, rival]
                leader[side > 0] = rival
        return best, ((vectors - self.points[best]) ** 2).sum(1)


def first_centroids(vectors: DataFrame, id_col: str, vector_col: str, k: int, dims: int, scale: float, seed: int) -> list[list[int]]:
    """The ``k`` usable vectors whose ids, behind the seed, have the smallest SHA-256; fewer if there are fewer."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = whole_vectors(batch.column(1), dims, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array([*rows], pa.list_(pa.int64()))], ["digest", "point"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    # Rows with equal ids follow each other in the order of their components.
    chosen = vectors.select(digest, vector_col).mapInArrow(whole, "digest string, point array<long>").orderBy("digest", "point").limit(k)
    return [list(row["point"]) for row in chosen.collect()]


def moved(vectors: DataFrame, vector_col: str, centroids: Centroids, scale: float) -> list[list[int]]:
    """Each centroid's vectors' mean, rounded down by component; centroids without vectors stay."""
    k, dims = centroids.points.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts vectors.
        sums = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            _, rows = whole_vectors(batch.column(0), dims, scale)
            best, _ = centroids.nearest(rows)
            np.add.at(sums, best, np.c_[rows, np.ones(len(rows), np.int64)])
        cluster, part = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, part, sums)], ["cluster", "part", "total"])

    # k * (dims + 1) rows, whatever the number of vectors.
    rows = (vectors.select(vector_col).mapInArrow(add_up, "cluster long, part long, total long")
            .groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect())
    sums = {(row["cluster"], row["part"]): row["total"] for row in rows}
    counts = [sums.get((c, dims), 0) for c in range(k)]
    return [[sums[c, d] // counts[c] for d in range(dims)] if counts[c] else centroids.points[c].tolist() for c in range(k)]


def centroid_sha256(point: list[int]) -> str:
    """Digest of a centroid's components, written as decimal integers with commas."""
    return hashlib.sha256(",".join(map(str, point)).encode()).hexdigest()


def cluster(vectors: DataFrame, id_col: str, vector_col: str, k: int, dims: int, rounds: int = 3, scale: float = 1.0,
            seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to the nearest of ``k`` centroids, which have moved ``rounds`` times.

    Returns one row per usable vector (``id_col``, cluster, distance, squared)
    and the centroids.  Left out are null vectors and those with another number
    of components, with a null, NaN or infinite one, or with one too large for
    exact 64-bit distances.  Rows with equal ids are separate vectors.  Without
    usable vectors there are neither rows nor centroids.
    """
    points = first_centroids(vectors, id_col, vector_col, k, dims, scale, seed)
    for _ in range(rounds if points else 0):
        points = moved(vectors, vector_col, Centroids.of(points), scale)
    return assigned(vectors, id_col, vector_col, points, dims, scale), points


def assigned(vectors: DataFrame, id_col: str, vector_col: str, points: list[list[int]], dims: int, scale: float) -> DataFrame:
    """Number of the nearest of the centroids ``points`` for each usable vector, and the squared distance to it."""
    centroids = Centroids.of(points) if points else None

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if centroids else ():
            at, rows = whole_vectors(batch.column(1), dims, scale)
            best, distance = centroids.nearest(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             [id_col, "cluster", "distance"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(nearest, f"`{id_col}` {kind}, cluster int, distance long")


def with_inertia(clustered: DataFrame, points: list[list[int]]) -> DataFrame:
    """Add cluster_inertia and inertia, the distances summed over the row's cluster and over all, and centroid_sha256."""
    clustered = reliable(clustered)
    # At most one row per centroid.
    sums = {row["cluster"]: row["total"] for row in clustered.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    own = F.array(*[F.lit(sums.get(c, 0)).cast("long") for c in range(len(points))] or [F.lit(0).cast("long")])
    digests = F.array(*[F.lit(centroid_sha256(p)) for p in points] or [F.lit("")])
    nth = F.col("cluster") + 1
    return clustered.select("*", F.element_at(own, nth).alias("cluster_inertia"), F.lit(sum(sums.values())).cast("long").alias("inertia"),
                            F.element_at(digests, nth).alias("centroid_sha256"))
