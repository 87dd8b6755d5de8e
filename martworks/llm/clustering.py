"""Exact k-means over whole-numbered vectors that rescans only vectors whose cluster is in doubt.

A vector keeps its cluster as long as the distance to its centroid (upper bound)
stays below the distance to every other one (lower bound).  When centroids move,
the gap between the two shrinks by at most the drift of its own centroid plus
the largest drift of the others.  So each cluster keeps a heap of gaps, each
offset by the drift that the cluster had accumulated when it was measured: only
vectors at the top whose gap has been used up are taken out and compared with all
centroids again.  The others are not touched, however many there are.

Vectors stay where they were read, in blocks with their heaps.  A pass maps
blocks to blocks and hands on only what moved from one cluster to another, which
is enough to bring the sums of the clusters up to date.  Passes are cached, and a
lost block is computed again from the vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.session import stored

DIMENSIONS, CLUSTERS, ROUNDS = 64, 40, 5
SCALE = 256
# Below this size of components, squared distances are exact in floating point.
LARGEST = 2**22
BLOCK_ROWS = 4096
# Bounds are held a little too narrow, so that rounding never hides a vector in doubt.
SLACK = 1e-9

_BLOCK = ("vec_id array<long>, points binary, cluster binary, heap_gaps binary, heap_rows binary, heap_sizes binary, "
          "moved array<struct<cluster: int, component: int, amount: long>>")


class Centroids(NamedTuple):
    """Where the centroids are, and per cluster how much of a gap their drift has used up so far."""

    points: np.ndarray
    used: np.ndarray


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``points`` (rows) to all ``centroids`` (columns)."""
    p, c = points.astype(np.float64), centroids.astype(np.float64)
    return (p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of 0")
    return scaled.astype(np.int32)


def drifted(before: Centroids, points: np.ndarray) -> Centroids:
    """The centroids after they moved to ``points``."""
    drift = np.sqrt(((points - before.points).astype(np.float64) ** 2).sum(1)) * (1 + SLACK)
    others = np.array([np.delete(drift, i).max(initial=0) for i in range(len(drift))])
    return Centroids(points, before.used + drift + others)


def _measured(points: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point (the smaller number at equal distance), and its gap with the offset of that cluster."""
    squares = squared_distances(points, centroids.points)
    nearest = squares.argmin(1)
    rows = np.arange(len(points))
    upper = np.sqrt(squares[rows, nearest])
    squares[rows, nearest] = np.inf
    lower = np.sqrt(squares.min(1))
    gaps = np.where(np.isinf(lower), np.inf, lower - upper - SLACK * (np.where(np.isinf(lower), 0, lower) + upper + 1))
    return nearest.astype(np.int32), gaps + centroids.used[nearest]


def _moves(points: np.ndarray, old: np.ndarray | None, new: np.ndarray, count: int) -> list[tuple[int, int, int]]:
    """What the sums (and, as last component, sizes) of clusters gain when ``points`` go from ``old`` to ``new``."""
    ones = np.column_stack([points.astype(np.int64), np.ones(len(points), np.int64)])
    gain = np.zeros((count, ones.shape[1]), np.int64)
    np.add.at(gain, new, ones)
    if old is not None:
        np.subtract.at(gain, old, ones)
    return [(int(c), int(j), int(gain[c, j])) for c, j in zip(*np.nonzero(gain))]


def _block(ids: pa.Array, points: np.ndarray, cluster: np.ndarray, heaps: list[tuple[np.ndarray, np.ndarray]],
           moved: list[tuple[int, int, int]]) -> pa.RecordBatch:
    gaps, rows = (np.concatenate([h[i] for h in heaps]) for i in (0, 1))
    sizes = np.array([len(h[0]) for h in heaps], np.int32)
    values = [ids, *(a.tobytes() for a in (points, cluster, gaps, rows, sizes)),
              [dict(zip(("cluster", "component", "amount"), m)) for m in moved]]
    move = pa.list_(pa.struct([("cluster", pa.int32()), ("component", pa.int32()), ("amount", pa.int64())]))
    kinds = [pa.list_(pa.int64()), *[pa.binary()] * 5, move]
    names = ["vec_id", "points", "cluster", "heap_gaps", "heap_rows", "heap_sizes", "moved"]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


def _first_pass(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of vectors, each with its nearest centroid."""
    count = len(centroids.points)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                points = whole_numbers(part.column("embedding").flatten().to_numpy().reshape(part.num_rows, -1))
                cluster, gaps = _measured(points, centroids)
                heaps = []
                for j in range(count):
                    rows = np.flatnonzero(cluster == j)
                    rows = rows[np.argsort(gaps[rows])]          # an ascending list is a heap
                    heaps.append((gaps[rows], rows.astype(np.int32)))
                yield _block(part.column("vec_id").to_pylist(), points, cluster, heaps,
                             _moves(points, None, cluster, count))

    return place


def _next_pass(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same blocks after the centroids moved."""
    count = len(centroids.points)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(batch.schema.names[:-1]).to_pylist():
                cluster = np.frombuffer(row["cluster"], np.int32).copy()
                points = np.frombuffer(row["points"], np.int32).reshape(len(cluster), -1)
                ends = np.cumsum(np.frombuffer(row["heap_sizes"], np.int32))[:-1]
                heaps = list(zip(np.split(np.frombuffer(row["heap_gaps"]), ends),
                                 np.split(np.frombuffer(row["heap_rows"], np.int32), ends)))
                opened, doubtful = {}, []
                for j, (gaps, rows) in enumerate(heaps):
                    if len(gaps) and gaps[0] <= centroids.used[j]:
                        heap = opened[j] = list(zip(gaps.tolist(), rows.tolist()))
                        while heap and heap[0][0] <= centroids.used[j]:
                            doubtful.append(heapq.heappop(heap)[1])
                moved = []
                if doubtful:
                    doubtful = np.array(doubtful)
                    nearest, gaps = _measured(points[doubtful], centroids)
                    for j, entry in zip(nearest.tolist(), zip(gaps.tolist(), doubtful.tolist())):
                        if j not in opened:
                            opened[j] = list(zip(heaps[j][0].tolist(), heaps[j][1].tolist()))
                        heapq.heappush(opened[j], entry)
                    changed = nearest != cluster[doubtful]
                    moved = _moves(points[doubtful[changed]], cluster[doubtful[changed]], nearest[changed], count)
                    cluster[doubtful] = nearest
                for j, heap in opened.items():
                    heaps[j] = (np.array([g for g, _ in heap], np.float64), np.array([r for _, r in heap], np.int32))
                yield _block(row["vec_id"], points, cluster, heaps, moved)

    return replace


def _distances(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per vector with its cluster and its squared distance to that centroid."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["vec_id", "points", "cluster"]).to_pylist():
                cluster = np.frombuffer(row["cluster"], np.int32)
                apart = np.frombuffer(row["points"], np.int32).reshape(len(cluster), -1) - centroids[cluster]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["vec_id"], pa.int64()), pa.array(cluster), pa.array((apart * apart).sum(1))],
                    ["vec_id", "cluster", "distance"])
    return measure


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    seed: int = 2) -> DataFrame:
    """Cluster the ``embedding`` arrays of ``vectors`` and return each vector's cluster.

    Components are taken as floor(256 * x), and all arithmetic is exact.  The
    first centroids are the ``clusters`` vectors whose ids have the smallest
    SHA-256 of ``<seed>:<vec_id>``.  Each round gives every vector to its
    nearest centroid (the smaller number at equal distance) and moves each
    centroid that has vectors to their mean, rounded down per component.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (sums of ``distance`` over the cluster and over all) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).

    Vectors that are null, have another number of components, or a null or
    non-finite one are left out.  Repeated rows count each time.  With fewer
    vectors than ``clusters`` each starts a cluster; without any there are no rows.
    Components of 16384 or more raise an error.
    """
    spark = vectors.sparkSession
    usable = F.coalesce((F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(usable)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r["embedding"] for r in kept.orderBy(draw, "embedding").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    points = whole_numbers(np.array(first)).astype(np.int64)
    centroids = Centroids(points, np.zeros(len(points)))
    sums = np.zeros((len(points), dimensions + 1), np.int64)

    passes = [kept.mapInArrow(_first_pass(centroids), _BLOCK).persist(StorageLevel.MEMORY_AND_DISK)]
    for _ in range(rounds):
        # one row per cluster and component at most
        for cluster, component, amount in (passes[-1].select(F.inline("moved")).groupBy("cluster", "component")
                                           .agg(F.sum("amount")).collect()):
            sums[cluster, component] += amount
        for old in passes[:-1]:
            old.unpersist()
        sizes = sums[:, -1:]
        centroids = drifted(centroids, np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids.points))
        passes = [passes[-1], passes[-1].mapInArrow(_next_pass(centroids), _BLOCK).persist(StorageLevel.MEMORY_AND_DISK)]

    placed = stored(passes[-1].mapInArrow(_distances(centroids.points), "vec_id long, cluster int, distance long"), "clusters")
    for old in passes:
        old.unpersist()
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = [(j, inertia[j], sum(inertia.values()), sha256(",".join(map(str, centroids.points[j])).encode()).hexdigest())
             for j in inertia]
    of_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", *of_cluster.columns[1:])


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
