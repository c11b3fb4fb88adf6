"""Nearest neighbours against a comparison of all pairs."""

import numpy as np

from shoplake.llm import neighbours


def test_results_equal_brute_force_and_odd_vectors_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 30)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 1200)] + 0.2 * rng.normal(size=(1200, 8))).astype(np.float32).astype(float)
    vectors[100:400] = vectors[100]  # many equal ones
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [float("inf")] * 8), (None, [1.0] * 8), (0, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=20).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1200, 20))
    for q, best in found.items():
        scores = np.einsum("ij,j->i", vectors, vectors[q])
        order = [i for i in np.lexsort((np.arange(1200), -scores.round(12))) if i != q][:20]
        assert [i for i, _ in best] == order
        assert np.allclose([s for _, s in best], scores[order])
    few = neighbours.nearest(df.where("vec_id < 3"), df.where("vec_id = 0"))
    assert [r.query_id for r in few.collect()] == [0, 0]
    assert neighbours.nearest(df.limit(0), df).count() == 0
