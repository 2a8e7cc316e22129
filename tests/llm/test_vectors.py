import numpy as np

from bibmatch.llm import vectors


def test_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 16))
    v = np.concatenate([base + rng.normal(scale=0.1, size=base.shape) for _ in range(20)]).astype(np.float32)
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(v)]
    rows += [(500, v[0].tolist(), 0), (501, None, 0), (502, [0.0] * 16, 0), (503, [None] * 16, 0), (504, v[0].tolist(), None)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [(i, np.array(x, float), label) for i, x, label in rows if i <= 500]
    for i, x, label in usable:
        links = [j for j, y, other in usable if j != i and other == label and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98]
        assert got[i].n_links == len(links)
        assert {got[j].component_id for j in links} <= {got[i].component_id}
    assert all(got[i].n_links == 0 and got[i].kept for i in (501, 502, 503, 504))


def test_regions_keep_the_compared_pairs_few_and_lose_no_link(spark, monkeypatch):
    """Vectors in regions of a few, with one cluster larger than a comparison."""
    monkeypatch.setattr(vectors, "GROUP", 64)
    rng = np.random.default_rng(3)
    base = np.concatenate([rng.normal(size=(400, 24)), np.repeat(rng.normal(size=(1, 24)), 150, 0)])
    v = np.concatenate([base, base[:300]]) + rng.normal(scale=0.08, size=(850, 24))
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    assert [got[i] for i in range(len(v))] == ((unit @ unit.T >= 0.98).sum(1) - 1).tolist()


def test_few_unlike_vectors_share_a_region(spark):
    n = 2000
    rows = [(i, x.tolist()) for i, x in enumerate(np.random.default_rng(4).normal(size=(n, 64)))]
    placed = vectors.with_regions(spark.createDataFrame(rows, "id long, v array<double>"), 1, 11)
    sizes = placed.selectExpr("posexplode(regions) as (turn, region)").groupBy("turn", "region").count()
    assert sizes.selectExpr("sum(count * (count - 1) / 2)").first()[0] < n * (n - 1) / 2 / 5
