"""Exact centroid clustering of vectors by a tournament of bisecting planes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import stored

# Scaled components stay below this, so that every sum of products fits in 64 bits.
LIMIT = 1 << 26


def scaled_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` and rounded down.

    Vectors of another width, or with a component that is missing, not
    finite or not below ``LIMIT`` once scaled, are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


class Bisectors:
    """The plane halfway between each two centroids, as an integer normal and threshold.

    A vector whose product with the normal of (a, b) is at most the threshold is
    no nearer to b than to a.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        square = (centroids * centroids).sum(axis=1)
        self.normal = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.threshold = square[None, :] - square[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it; ties go to the smaller number.

        The winner so far meets each further centroid once, so k centroids take k - 1 sign tests.
        """
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normal[best, rival]) - self.threshold[best, rival]
            best[side > 0] = rival
        away = vectors - self.centroids[best]
        return best, (away * away).sum(axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(batches: Iterator[pa.RecordBatch], bisectors: Bisectors) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of the vectors nearest to each centroid, per batch."""
    k, width = bisectors.centroids.shape
    for batch in batches:
        vectors = _matrix(batch["vector"], width)
        cluster, _ = bisectors.nearest(vectors)
        sums = np.zeros((k, width), np.int64)
        np.add.at(sums, cluster, vectors)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k)), pa.array(np.bincount(cluster, minlength=k)), pa.array(sums.tolist())],
            ["cluster", "n", "sums"])


def _assign(batches: Iterator[pa.RecordBatch], bisectors: Bisectors) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = bisectors.nearest(_matrix(batch["vector"], bisectors.centroids.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    k, width = centroids.shape
    parts = vectors.mapInArrow(partial(_sums, bisectors=Bisectors(centroids)), "cluster long, n long, sums array<long>")
    exact = "decimal(38,0)"
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("sums")[i].cast(exact)).alias(f"s{i}") for i in range(width)])
    out = centroids.copy()
    # One row per centroid.
    for row in totals.where("n > 0").collect():
        out[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(width)]
    return out


def cluster_vectors(vectors: DataFrame, start_order: Column, k: int = 40, rounds: int = 5,
                    width: int = 64, scale: int = 256) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of moving them.

    Reads ``vec_id`` and ``embedding``.  The first centroids are the ``k``
    vectors that come first by ``start_order``, an expression over ``vec_id``; vectors
    that tie there follow each other by their components.  All arithmetic is on integers, so reruns and
    other partitionings give the same result.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid``.  Vectors left out by ``scaled_vectors`` have no row;
    repeated rows count each time.  With fewer than ``k`` vectors each starts a centroid, and an
    empty table gives an empty result.
    """
    usable = stored(scaled_vectors(vectors, width, scale), "scaled-vectors")
    first = usable.orderBy(start_order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    if first:
        for _ in range(rounds):
            centroids = _moved(usable, centroids)
    assigned = stored(usable.mapInArrow(
        partial(_assign, bisectors=Bisectors(centroids)), "vec_id long, cluster int, distance long"), "clusters")
    named = vectors.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    # At most one row per centroid.
    return assigned.join(F.broadcast(named.join(inertia, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    """Hexadecimal SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)


def start_key(vec_id: Column, seed: int) -> Column:
    """A fixed shuffled order of ids: the SHA-256 of seed and id."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), vec_id.cast("string")), 256)
