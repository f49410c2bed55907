"""Cluster vectors around centroids in whole numbers, so that every run gives the same result.

The nearest centroid is found by equal-average equal-variance search.  Centroids are
sorted by the sum of their components, and each vector looks at them outward from its
own sum.  The difference of the sums alone gives a least distance, which only grows on
the way out, so the search ends when it exceeds the best distance.  A centroid on the
way is passed over if the difference of the deviations makes it too far.  What is left
is compared by exact squared distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainline.llm.storage import store
from chainline.llm.workers import find_package

#: Components are held to this size, so that every squared distance fits 64 bits.
LARGEST = 2**27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one in a tie, and its squared distance."""
    size = vectors.shape[1]
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    # a centroid beyond either end that no vector reaches
    sums = np.concatenate([[-np.inf], centroids.sum(axis=1)[order], [np.inf]])
    deviations = np.concatenate([[0], _deviation(centroids)[order], [0]])
    own_sum, own_deviation = vectors.sum(axis=1), _deviation(vectors)

    best = np.full(len(vectors), np.iinfo("int64").max)
    cluster = np.full(len(vectors), len(centroids))
    limit = np.full(len(vectors), np.finfo("float64").max)
    right = np.searchsorted(sums, own_sum)
    left = right - 1
    searching = np.arange(len(vectors))
    while len(searching):
        to_left = own_sum[searching] - sums[left[searching]]
        to_right = sums[right[searching]] - own_sum[searching]
        leftward = to_left <= to_right
        gap = np.where(leftward, to_left, to_right) ** 2 / size
        going = gap <= limit[searching]
        searching, leftward, gap = searching[going], leftward[going], gap[going]
        at = np.where(leftward, left[searching], right[searching])
        left[searching[leftward]] -= 1
        right[searching[~leftward]] += 1

        close = gap + (own_deviation[searching] - deviations[at]) ** 2 <= limit[searching]
        rows, number = searching[close], order[at[close] - 1]
        distance = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
        rows = rows[better]
        best[rows], cluster[rows] = distance[better], number[better]
        # room for rounding, so that no tie is missed
        limit[rows] = best[rows] * (1 + 1e-12) + 1 + 1e-12 * own_deviation[rows] ** 2
    return cluster, best


def _deviation(vectors: np.ndarray) -> np.ndarray:
    """The root of the summed squared differences from each vector's mean."""
    return np.sqrt(((vectors - vectors.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def whole_numbers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """The vectors of a column, each component ``floor(scale * x)``."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("float64")
    scaled = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype("int64")
    return scaled.reshape(-1, size)


def usable_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id, embedding`` of the vectors with ``size`` components, all of them finite numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & ~bad)


def first_centroids(usable: DataFrame, clusters: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose ids come first by the hash of seed and id; fewer if there are fewer."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = usable.orderBy(place.asc_nulls_last(), "embedding").limit(clusters).select("embedding").toArrow()
    return whole_numbers(rows["embedding"].combine_chunks(), size, scale)


def moved_centroids(usable: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of the vectors nearest to it; one without vectors stays.

    Every task adds up its own vectors, so one row for each task and centroid is shuffled.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), "int64"), np.zeros(centroids.shape, "int64")
        for batch in batches:
            vectors = whole_numbers(batch.column(0), centroids.shape[1], scale)
            cluster, _ = nearest(vectors, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += vectors[cluster == number].sum(axis=0)
        filled = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": pa.array(filled, pa.int32()), "vectors": pa.array(counts[filled]),
                               "sums": pa.array(list(sums[filled]), pa.list_(pa.int64()))})

    parts = usable.select("embedding").mapInArrow(add_up, "cluster int, vectors long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("vectors"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1]))))
    moved = centroids.copy()
    for number, count, sums in totals.collect():  # a row for each centroid
        moved[number] = [total // count for total in sums]
    return moved


def assigned_vectors(usable: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(whole_numbers(batch.column(1), centroids.shape[1], scale), centroids)
            yield pa.record_batch({"vec_id": batch.column(0), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    return usable.mapInArrow(assign, f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64,
                    scale: int = 256, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Every usable vector's cluster, and a row for each cluster.

    The first result has ``vec_id, cluster, distance``, the second ``cluster, centroid,
    centroid_sha256, cluster_inertia, inertia``: squared distances summed over the cluster
    and over all, null if beyond 64 bits.  Clusters without vectors are in the second only,
    with an inertia of 0.  Vectors that are null, of another size, or hold nulls or numbers
    that aren't finite are left out.  Repeated rows count each, and other columns are ignored.
    """
    find_package()
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, size)
    centroids = first_centroids(usable, clusters, size, scale, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(usable, centroids, scale)
    assigned = store(assigned_vectors(usable, centroids, scale), "clusters")
    inertia = {row.cluster: row for row in  # a row for each centroid
               assigned.groupBy("cluster").agg(F.try_sum("distance").alias("sum"), F.count("*").alias("n")).collect()}
    known = [row.sum for row in inertia.values()]
    total = None if None in known or sum(known) >= 2**63 else sum(known)
    rows = [(number, centroid, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest(),
             inertia[number].sum if number in inertia else 0, total) for number, centroid in enumerate(centroids.tolist())]
    return assigned, spark.createDataFrame(
        rows, "cluster int, centroid array<long>, centroid_sha256 string, cluster_inertia long, inertia long")
