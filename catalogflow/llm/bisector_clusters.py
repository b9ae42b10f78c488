"""K-means clusters in exact integer arithmetic, assigned by a tournament of bisectors.

For two centroids a and b, the sign of x . 2(b - a) - (|b|^2 - |a|^2) tells
which one is nearer to x: the plane halfway between them has an integer normal
and an integer threshold.  Both are computed once a round for every pair of
centroids.  A vector then needs k - 1 sign tests, each of which eliminates one
centroid; a zero favours the smaller number.  Only the winner's distance is
computed.

Every round reads the vectors where they lie.  What leaves a task are sums for
each cluster, so nothing is shuffled but k rows a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.vectors import matrix, scaled

PART = 4096  # vectors that are compared at a time


class Bisectors:
    """The planes halfway between each two centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids**2).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of the nearest centroid, the smaller one of a tie, and its squared distance."""
        left = np.tile(np.arange(len(self.centroids)), (len(x), 1))
        while left.shape[1] > 1:
            winners = [left[:, -1:]] if left.shape[1] % 2 else []
            pairs = []
            for at in range(0, left.shape[1] - 1, 2):
                a, b = left[:, at], left[:, at + 1]
                beyond = np.einsum("ij,ij->i", x, self.normals[a, b]) > self.thresholds[a, b]
                pairs.append(np.where(beyond, b, a)[:, None])
            left = np.hstack(pairs + winners)
        return left[:, 0], ((x - self.centroids[left[:, 0]]) ** 2).sum(axis=1)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors with the smallest hashes of seed and id; fewer if there aren't so many."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()
    return np.array([r.x for r in rows], np.int64)


def cluster_totals(vectors: DataFrame, bisectors: Bisectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each cluster: how many vectors it has, the sums of their components, and that of their distances."""
    k, width = bisectors.centroids.shape
    shared = vectors.sparkSession.sparkContext.broadcast(bisectors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 2), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, PART):
                x = matrix(batch.column("x").slice(at, PART))
                cluster, distance = shared.value.nearest(x)
                np.add.at(totals, cluster, np.hstack([x, np.ones((len(x), 1), np.int64), distance[:, None]]))
        cluster, place = np.nonzero(totals)
        yield pa.record_batch({"cluster": cluster, "place": place, "total": totals[cluster, place]})

    parts = vectors.select("x").mapInArrow(scan, "cluster long, place long, total long")
    sums = np.zeros((k, width + 2), object)
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cluster, row.place] = int(row.total)
    return sums[:, width], sums[:, :width], sums[:, width + 1]


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 8, rounds: int = 10, dimensions: int = 64, factor: int = 1024, seed: int = 3) -> DataFrame:
    """id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 for every usable vector.

    Vectors are rounded down to multiples of 1/factor.  A vector takes part if
    it has `dimensions` components, all there, finite and small enough for
    64-bit distances (for 64 components up to 2^27 after scaling).  In each of
    the rounds, a cluster's centroid becomes the mean of its vectors, rounded
    down; one without vectors stays.  Repeated rows count each.  With fewer than
    k vectors there are fewer clusters, and without any the result is empty.
    A sum of distances that doesn't fit a bigint is null.
    """
    x: Column = F.when(F.size(vector_column) == dimensions, scaled(F.col(vector_column), factor, isqrt((1 << 60) // dimensions)))
    usable = vectors.select(F.col(id_column).alias("id"), x.alias("x")).where("x is not null")
    centroids = first_centroids(usable, k, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        n, sums, _ = cluster_totals(usable, Bisectors(centroids))
        filled = n > 0
        centroids[filled] = (sums[filled] // n[filled, None]).astype(np.int64)
    bisectors = Bisectors(centroids)
    shared = vectors.sparkSession.sparkContext.broadcast(bisectors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PART):
                part = batch.slice(at, PART)
                cluster, distance = shared.value.nearest(matrix(part.column("x")))
                yield pa.record_batch({"id": part.column("id"), "cluster": cluster.astype(np.int32), "distance": distance})

    id_type = usable.schema["id"].dataType.simpleString()
    assigned = usable.mapInArrow(scan, f"id {id_type}, cluster int, distance long")
    inertia = cluster_totals(usable, bisectors)[2] if len(centroids) else []
    fits = [int(i) if i < 1 << 63 else None for i in [*inertia, sum(inertia)]]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, fits[c], fits[-1], name) for c, name in enumerate(names)]
    clusters = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
