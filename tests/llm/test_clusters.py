"""Centroid clustering against plain distances on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from airshed.llm.clusters import Bisectors, cluster_vectors, start_key


def brute(vectors: np.ndarray, first: np.ndarray, rounds: int):
    centroids = first.copy()

    def nearest():
        away = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(rounds):
        cluster, _ = nearest()
        for c in set(cluster):
            members = vectors[cluster == c]
            centroids[c] = members.sum(axis=0) // len(members)
    return *nearest(), centroids


def test_tournament_finds_the_nearest_and_the_smaller_of_equals():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-3, 4, (9, 3))
    vectors = rng.integers(-4, 5, (500, 3))
    away = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = Bisectors(centroids).nearest(vectors)
    assert (cluster == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=3)]) for i in range(200)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [math.nan, 1.0, 1.0]), (904, [math.inf, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, 5) for r in rows + odd], "vec_id long, embedding array<double>, cluster long").repartition(4)
    got = {r.vec_id: r for r in cluster_vectors(table, F.col("vec_id"), k=6, rounds=3, width=3, scale=16).collect()}
    vectors = np.floor(16 * np.array([v for _, v in rows])).astype(np.int64)
    cluster, distance, centroids = brute(vectors, vectors[:6], 3)
    assert set(got) == {i for i, _ in rows}
    for (i, _), c, d in zip(rows, cluster, distance):
        assert (got[i].cluster, got[i].distance, got[i].centroid) == (c, d, centroids[c].tolist())
        assert (got[i].cluster_inertia, got[i].inertia) == (distance[cluster == c].sum(), distance.sum())


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    row, = cluster_vectors(one, start_key(F.col("vec_id"), 2), width=2).collect()
    assert (row.cluster, row.distance, row.inertia) == (0, 0, 0)
    assert cluster_vectors(one.limit(0), F.col("vec_id"), width=2).collect() == []
