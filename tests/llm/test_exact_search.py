"""Exact search against all scores computed one by one."""

from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from riskwire.llm import exact_search


def plain_search(rows, k):
    """The best matches of every third vec_id, over all rows."""
    sound = [(i, [floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and isfinite(x) for x in v)]
    out = []
    for i, q in sound:
        if i % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=False)), j) for j, v in sound if j != i)[:k]
            out += [(i, rank, j, max(-2 ** 63, min(2 ** 63 - 1, -s))) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(out)


def test_best_matches_are_those_of_all_pairs(spark, monkeypatch):
    rnd = np.random.default_rng(7)
    vectors = [v.tolist() for v in rnd.normal(size=(150, 20)).astype(np.float32)]
    sparse = [(rnd.normal(size=20) * (rnd.random(20) < 0.1)).astype(np.float32).tolist() for _ in range(60)]
    odd = [None, [], [0.0] * 20, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0], [-3.0] * 23, vectors[0], vectors[0], [-1e-9] * 20]
    rows = [*enumerate(vectors + sparse + odd), (None, vectors[1]), (9, vectors[9]), (10, vectors[3])]
    table = spark.createDataFrame([(*r, 5, "clash") for r in rows], "vec_id long, embedding array<float>, score int, terms string")
    for sizes in ((2048, 512, 256, 8), (40, 16, 7, 3)):
        for name, size in zip(("SHARD", "BLOCK", "QUERIES", "STEP"), sizes, strict=True):
            monkeypatch.setattr(exact_search, name, size)
        for k in (5, 300):
            assert sorted(map(tuple, exact_search.top_k(table, F.col("vec_id") % 3 == 0, k=k).collect())) == plain_search(rows, k)
    assert exact_search.top_k(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0
    only_empty = table.where("size(embedding) = 0 or vec_id = 0").withColumn("embedding", F.array().cast("array<float>"))
    assert [tuple(r) for r in exact_search.top_k(only_empty, F.col("vec_id") == 0).collect()] == [(0, 1, 151 + 60, 0)]


def test_scores_beyond_doubles_are_exact(spark):
    rows = [(i, [float(2 ** 20 + i), 3.0e6 + i, -1.0]) for i in range(9)] + [(20, [3e38, 1.0, 1.0]), (21, [-3e38, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    small = table.where("vec_id < 20")
    assert sorted(map(tuple, exact_search.top_k(small, F.col("vec_id") % 3 == 0).collect())) == plain_search(rows[:9], 5)
    best = exact_search.top_k(table, F.col("vec_id") == 0, k=1).first()
    assert (best.vec_id, best.score) == (20, 2 ** 63 - 1)
