"""Centroid clustering against whole-number arithmetic over all pairs."""

import hashlib
import math

import numpy as np
import pytest

from bibmatch.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    middle = [kept[i] for i in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))
    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(near(v)[1], []).append(v)
        for n, found in groups.items():
            middle[n] = [sum(column) // len(found) for column in zip(*found)]
    return {i: near(v)[::-1] for i, v in kept.items()}, middle


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(1)
    v = np.concatenate([rng.normal(size=(300, 8)), rng.integers(-1, 2, (200, 8))]).astype(np.float32)
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(900, None), (901, [1.0] * 7), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] + [0.0] * 7), (905, v[0].tolist())]
    table = spark.createDataFrame([(i, x, "y") for i, x in rows], SCHEMA).repartition(3)
    found, middle = centroids.cluster_vectors(table, k=6, rounds=4, dimensions=8)
    want, plain = plain_clusters(rows, 6, 4)
    assert middle.tolist() == plain
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want


def test_equally_near_centroids_give_the_smaller_number():
    search = centroids.NearestCentroid(np.array([[5, 5], [0, 0], [0, 0], [10, 0]]))
    assert [x.tolist() for x in search(np.array([[0, 0], [5, 0], [9, 9]]))] == [[1, 0, 0], [0, 25, 32]]


@pytest.mark.parametrize("rows", [[], [(1, None, "y")]])
def test_no_usable_vector(spark, rows):
    assert centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA))[0].count() == 0
