import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import vector_search


def rows_of(rng, n):
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.2 * rng.normal(size=8)).tolist()) for i in range(n)]
    rows[7] = (7, rows[8][1])  # a tie
    return rows + [(1000, None), (1010, [1.0, None] + [0.0] * 6), (1020, [float("nan")] * 8), (1030, [float("inf")] * 8), (1040, [])]


@pytest.mark.parametrize("shard,leaf", [(64, 8), (8192, 128)])
def test_matches_all_scores(spark, monkeypatch, shard, leaf):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 16)
    monkeypatch.setattr(vector_search.BallTree.__init__, "__defaults__", (leaf,))
    rows = rows_of(np.random.default_rng(2), 400)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = sorted(tuple(r) for r in vector_search.top_k(df, F.col("vec_id") % 10 == 0).collect())
    v = np.floor(np.array([x for _, x in rows[:400]], np.float32).astype(float) * 1024).astype(np.int64)
    want = []
    for q in range(0, 400, 10):
        found = sorted((-int(v[q] @ v[i]), i) for i in range(400) if i != q)[:10]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(found, start=1)]
    assert got == want


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert vector_search.top_k(df.limit(0), F.col("vec_id") == 0).collect() == []
