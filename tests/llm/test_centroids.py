"""Centroid clustering against plain loops over all centroids."""

import hashlib
import math
import random

import numpy as np
import pytest

from chainline.llm import centroids


@pytest.mark.parametrize("largest", [1, 100, centroids.LARGEST])
@pytest.mark.parametrize("count", [1, 2, 40])
def test_nearest_equals_a_full_comparison(largest, count):
    rng = np.random.default_rng(count)
    size = 4 if largest == 1 else 64  # small vectors have many ties
    vectors, centres = rng.integers(-largest, largest + 1, (2000, size)), rng.integers(-largest, largest + 1, (count, size))
    centres[-1] = centres[0]
    cluster, distance = centroids.nearest(vectors, centres)
    distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def by_loops(rows, clusters, rounds):
    vectors = [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows]
    first = sorted(vectors, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centres = [vector for _, vector in first[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(vector, centre)), number) for number, centre in enumerate(centres)) for _, vector in vectors]

    for _ in range(rounds):
        found = assign()
        for number in range(len(centres)):
            own = [vector for (_, vector), (_, cluster) in zip(vectors, found) if cluster == number]
            if own:
                centres[number] = [sum(part) // len(own) for part in zip(*own)]
    return {vec_id: (cluster, distance) for (vec_id, _), (distance, cluster) in zip(vectors, assign())}, centres


def test_clusters_equal_plain_loops(spark):
    rng = random.Random(4)
    rows = [(number, [float(np.float32(rng.gauss(number % 5, 0.7))) for _ in range(6)]) for number in range(300)]
    odd = [(1000, None), (1001, [1.0] * 5), (1002, [1.0] * 5 + [None]), (1003, [float("nan")] * 6), (1004, [float("inf")] * 6), (1005, [])]
    df = spark.createDataFrame([(*row, 7) for row in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(5)
    assigned, clusters = centroids.cluster_vectors(df, clusters=8, rounds=3, size=6)
    expected, centres = by_loops(rows, 8, 3)
    assert {row.vec_id: (row.cluster, row.distance) for row in assigned.collect()} == expected
    summed = clusters.orderBy("cluster").collect()
    assert [row.centroid for row in summed] == centres
    assert [row.cluster_inertia for row in summed] == [sum(d for c, d in expected.values() if c == number) for number in range(8)]
    assert {row.inertia for row in summed} == {sum(d for _, d in expected.values())}


def test_fewer_vectors_than_clusters_repeated_rows_and_none(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 5.0]), (2, [1e30, -1e30])], "vec_id long, embedding array<double>")
    assigned, clusters = centroids.cluster_vectors(df, size=2)
    assert sorted(row.distance for row in assigned.collect()) == [0, 0, 0, 0] and clusters.count() == 4
    assigned, clusters = centroids.cluster_vectors(df.where("false"), size=2)
    assert assigned.count() == clusters.count() == 0
