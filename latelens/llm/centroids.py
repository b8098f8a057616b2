"""Centroid clustering of vectors in exact integer arithmetic.

Every vector keeps the integer dot products with all centroids, stored between
rounds. A round changes few components of a centroid, often none, so products
are updated with the components that changed instead of being computed anew;
the nearest centroid then follows from them and the squared lengths. Sums and
floors are exact, so a result never depends on partitions or their order.

Only the centroids and their component sums, a few numbers for each cluster,
pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.session import Rounds

#: Components are multiplied by this and rounded down to integers.
SCALE = 64
#: Largest absolute integer component with which 64-bit distances stay exact.
LARGEST = 1 << 26

STATE = "x array<int>, length bigint, dots array<bigint>, cluster int, distance bigint"


class Clusters(NamedTuple):
    """``members`` has the columns key, ``cluster`` and ``distance`` (squared);
    ``centroids`` holds the final components of each cluster."""

    members: DataFrame
    centroids: list[list[int]]


def usable_vectors(vectors: DataFrame, key: str, vector: str, dims: int) -> DataFrame:
    """(``key``, ``x``) of the vectors with ``dims`` finite components, as integers.

    A component too large for exact distances fails the job.
    """
    v = vectors[vector]
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))

    def whole(c):
        scaled = F.floor(c.cast("double") * F.lit(float(SCALE)))
        return F.when(F.abs(c) <= LARGEST // SCALE, scaled.cast("int")).otherwise(
            F.raise_error(F.lit("a vector component is too large")).cast("int"))

    kept = vectors.where(v.isNotNull() & (F.size(v) == dims)).where(finite)
    return kept.select(vectors[key].alias("key"), F.transform(v, whole).alias("x"))


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors whose keys have the ``k`` smallest hashes under ``seed``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    return [row.x for row in points.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()]


def _matrix(column: pa.ListArray, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _assign(points: DataFrame, centroids: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """The state of every vector under ``centroids``; ``before`` are those of its stored products."""
    k, dims = centroids.shape
    lengths = (centroids ** 2).sum(axis=1)
    change = centroids if before is None else centroids - before

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"], dims, np.int64)
            if before is None:
                length, dots = (x ** 2).sum(axis=1), np.zeros((len(x), k), np.int64)
            else:
                length, dots = batch["length"].to_numpy(), _matrix(batch["dots"], k, np.int64)
            for c in range(k):
                changed = np.flatnonzero(change[c])
                if len(changed):
                    dots[:, c] += x[:, changed] @ change[c, changed]
            distances = lengths - 2 * dots
            cluster = distances.argmin(axis=1)  # the first of equal ones
            distance = distances[np.arange(len(x)), cluster] + length
            offsets = np.arange(0, len(x) * k + 1, k, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["x"], pa.array(length),
                 pa.ListArray.from_arrays(offsets, pa.array(dots.ravel())),
                 pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["key", "x", "length", "dots", "cluster", "distance"])

    return points.mapInArrow(assign, f"key {points.schema['key'].dataType.simpleString()}, {STATE}")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; without vectors it stays."""
    moved = centroids.copy()
    sums = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(
        *(F.sum(F.get("x", F.lit(i))) for i in range(centroids.shape[1]))).alias("sums"))
    for row in sums.collect():
        moved[row.cluster] = [total // row.n for total in row.sums]
    return moved


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    k: int = 16, rounds: int = 3, dims: int = 64, seed: int = 1) -> Clusters:
    """Assign vectors to ``k`` clusters after ``rounds`` moves of their centroids.

    Vectors that are null, of another length than ``dims`` or have null or
    non-finite components are left out. Equal distances go to the centroid with
    the smaller number. Repeated rows count each time. With fewer than ``k``
    vectors each of them starts a centroid; without any, the result is empty.
    Other columns are ignored.
    """
    points = usable_vectors(vectors, key, vector, dims)
    start = first_centroids(points, k, seed)
    if not start:
        return Clusters(points.selectExpr(f"key AS `{key}`", "0 AS cluster", "0L AS distance"), [])
    centroids, stored = np.array(start, np.int64), Rounds("clusters")
    state = stored.keep(_assign(points, centroids, None))
    for _ in range(rounds):
        before, centroids = centroids, _means(state, centroids)
        state = stored.keep(_assign(state, centroids, before))
    return Clusters(state.select(F.col("key").alias(key), "cluster", "distance"), centroids.tolist())


def with_inertia(clusters: Clusters) -> DataFrame:
    """``members`` with the summed distance of their cluster and of all clusters, and a
    checksum of the cluster's final centroid."""
    members = clusters.members
    spark = members.sparkSession
    sums = {row.cluster: int(row.inertia) for row in members.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    rows = [(number, sums.get(number, 0), sum(sums.values()),
             hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
            for number, centroid in enumerate(clusters.centroids)]
    # One row for each cluster.
    of_cluster = spark.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(of_cluster), "cluster").select(
        *members.columns, "cluster_inertia", "inertia", "centroid_sha256")
