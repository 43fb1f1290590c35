"""Clustering whole-number vectors around centroids, with exact results.

Vectors are rounded down to whole numbers, so that few values occur in each
dimension.  In every round the squared difference of each occurring value to
each centroid is tabulated once per dimension; the distance of a vector is then
a sum of looked-up numbers.  Rounds send back one sum per centroid and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import map_arrow, written

#: Vectors whose distances are looked up at once.
ROWS_AT_ONCE = 4096
#: Squared distances stay exact in 64 bits below this value.
LARGEST = 1 << 26


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (of equally near ones the
    smallest) and the squared distance to it."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T, strict=True):
        occurring, place = np.unique(values, return_inverse=True)
        total += np.square(occurring[:, None] - centres).take(place, 0)
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _vectors(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part.column(0), part.column("whole").flatten().to_numpy().reshape(-1, dimensions)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per centroid and dimension, the ``total`` of its vectors and their ``number``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, part in _vectors(batches, centroids.shape[1]):
            cluster, _ = nearest(part, centroids)
            order = np.argsort(cluster, kind="stable")
            found, first, size = np.unique(cluster[order], return_index=True, return_counts=True)
            total[found] += np.add.reduceat(part[order], first)
            number[found] += size
        place = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(total.ravel()),
                                          pa.array(np.repeat(number, total.shape[1]))],
                                         ["cluster", "dimension", "total", "number"])

    sums = map_arrow(vectors.select("key", "whole"), run, "cluster bigint, dimension bigint, total bigint, number bigint")
    return sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("number").alias("number"))


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
                    clusters: int = 40, rounds: int = 5, steps: int = 256, seed: str = "2") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    Components are multiplied by ``steps`` and rounded down.  The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<key>``, in
    that order, so they depend neither on the order of rows nor on partitions.
    Each round moves every centroid that has vectors to their mean, rounded down.

    Returns ``key``, ``cluster``, the squared ``distance``, its sum over the
    cluster (``cluster_inertia``) and over all vectors (``inertia``), and the
    SHA-256 of the final centroid's components joined by commas
    (``centroid_sha256``).  Rows whose vector is missing, has another length or
    a component that is missing or not finite are left out.  Repeated rows each
    count.  With fewer vectors than ``clusters``, each starts as a centroid.
    Vectors with a component beyond ``LARGEST / steps`` raise an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("bigint"))
    kept = table.where((F.size(vector) == dimensions) & finite).select(F.col(key).alias("key"), whole.alias("whole"))
    small = F.forall("whole", lambda x: F.abs(x) < LARGEST)
    vectors = written(kept.withColumn("whole", F.when(small, F.col("whole")).otherwise(
        F.raise_error(F.lit(f"a component reaches {LARGEST} steps")))), "vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.select("whole", rank.alias("rank")).orderBy("rank", "whole").limit(clusters).collect()
    centroids = np.array([r["whole"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        for r in _sums(vectors, centroids).where("number > 0").collect():
            centroids[r["cluster"], r["dimension"]] = r["total"] // r["number"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, part in _vectors(batches, dimensions):
            cluster, distance = nearest(part, centroids)
            yield pa.RecordBatch.from_arrays([keys, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["key", "cluster", "distance"])

    kind = vectors.schema["key"].dataType.simpleString()
    assigned = written(map_arrow(vectors, run, f"key {kind}, cluster int, distance bigint"), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    facts = table.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
