"""Connected components against a union-find over the same edges."""

import random

import pytest

from bibmatch.operators import components as module


@pytest.mark.parametrize("name", [int, "k{}".format])
def test_random_chain_and_star(spark, monkeypatch, name):
    """Small chunks in several tasks, so that no task sees a whole component."""
    monkeypatch.setattr(module, "CHUNK", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(400)]
    edges += [(5000 + i, 5001 + i) for i in range(300)] + [(9000, 9001 + i) for i in range(300)] + [(1, 1), (2, 3), (3, 2)]
    edges = [(name(a), name(b)) for a, b in edges]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    try:
        rows = module.components(spark.createDataFrame(edges, ["a", "b"])).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, rows)) == sorted((x, root(x)) for x in parent)
