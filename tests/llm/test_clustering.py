"""Clusters by heaps of bounds against plain k-means, on made-up vectors with ties, repeats and odd rows."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from martworks.llm import clustering
from tests.conftest import data_dir

VECTORS = "vec_id long, embedding array<float>, cluster int, distance long"


def plain(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    if not kept:
        return []
    drawn = sorted(kept, key=lambda r: (sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    points = np.array([v for _, v in kept])
    centroids = np.array([v for _, v in drawn[:clusters]])

    def nearest():
        squares = np.array([((points - c) ** 2).sum(1) for c in centroids])
        return squares.argmin(0), squares.min(0)

    for _ in range(rounds):
        cluster, _ = nearest()
        for j in set(cluster.tolist()):
            mine = points[cluster == j]
            centroids[j] = mine.sum(0) // len(mine)
    cluster, squares = nearest()
    inertia = [int(squares[cluster == j].sum()) for j in range(len(centroids))]
    names = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted(((i, int(j), int(d), inertia[j], int(squares.sum()), names[j]) for (i, _), j, d in zip(kept, cluster, squares)),
                  key=str)


@pytest.mark.parametrize("scale", [0.01, 1, 200])
def test_equals_plain_k_means(spark, monkeypatch, scale):
    rnd = np.random.default_rng(7)
    middles = rnd.normal(size=(9, 4))
    found = (middles[rnd.integers(0, 9, 1500)] + rnd.normal(size=(1500, 4)) * 0.4) * scale
    rows = [(i, [float(np.float32(x)) for x in v], 1, 1) for i, v in enumerate(found)]
    rows += [rows[3], rows[3], (None, [0.0] * 4, 1, 1), (-1, None, 1, 1), (-2, [1.0] * 3, 1, 1), (-3, [1.0, None, 1.0, 1.0], 1, 1),
             (-4, [1.0, float("nan"), 1.0, 1.0], 1, 1), (-5, [1.0, float("-inf"), 1.0, 1.0], 1, 1), (-6, [], 1, 1)]
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 100)
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = clustering.cluster_vectors(vectors, clusters=12, rounds=5, dimensions=4)
    assert sorted(map(tuple, got.collect()), key=str) == plain([r[:2] for r in rows], 12, 5, 4)


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(5)], VECTORS)
    assert {(r.cluster, r.distance, r.inertia) for r in clustering.cluster_vectors(same, dimensions=2).collect()} == {(0, 0, 0)}
    assert clustering.cluster_vectors(same, dimensions=3).count() == 0


def test_registered_clusters(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = clustering.embedding_clusters(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, got), key=str) == plain(vectors, 40, 5, 64)


def test_only_vectors_in_doubt_are_measured_again(monkeypatch):
    rnd = np.random.default_rng(2)
    middles = rnd.normal(size=(6, 8)) * 3
    points = clustering.whole_numbers(middles[rnd.integers(0, 6, 600)] + rnd.normal(size=(600, 8)) * 0.2)
    centroids = clustering.Centroids(clustering.whole_numbers(middles).astype(np.int64), np.zeros(6))
    cluster, gaps = clustering._measured(points, centroids)
    moved = clustering.drifted(centroids, centroids.points + 5)
    assert (gaps <= moved.used[cluster]).mean() < 0.05
