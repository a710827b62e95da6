import numpy as np
import pytest

from tablescope.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>"


def groups_of(rows):
    """Links and components by all pairs."""
    ids = [i for i, _ in rows]
    v = [None if x is None or None in x or not np.isfinite(x).all() or not np.any(x) else np.float32(x).astype(float) for _, x in rows]
    near = [[a != b and v[a] is not None and v[b] is not None and len(v[a]) == len(v[b]) and v[a] @ v[b] / (np.linalg.norm(v[a]) * np.linalg.norm(v[b])) >= 0.9 - 1e-15 for b in range(len(v))] for a in range(len(v))]
    least = list(ids)
    for _ in ids:
        least = [min([least[a], *(least[b] for b in np.flatnonzero(near[a]))]) for a in range(len(v))]
    return sorted((i, sum(n), c) for i, n, c in zip(ids, near, least))


@pytest.mark.parametrize("block,tile,fan", [(32, 8, 3), (8192, 256, 16)])
def test_matches_all_pairs(spark, monkeypatch, block, tile, fan):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    monkeypatch.setattr(vector_links, "FAN", fan)
    monkeypatch.setattr(vector_links, "TILE", tile)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    rows = [(i, ((centres[rng.integers(40)] + rng.choice([0.05, 0.2, 0.3]) * rng.normal(size=12)) * rng.choice([1e-9, 1, 1e6])).tolist()) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(50)]
    rows += [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] + [1.0] * 11), (404, []), (405, [1.0]), (406, [2.0]), (407, [-1.0])]
    rows += [(500, [10.0, 0.0, 0.0, 0.0]), (501, [9.0, 3.0, 3.0, 1.0]), (502, [9.0, 3.0, 3.0, 1.001])]  # exactly on the threshold, and just below
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in vector_links.similar_vectors(df).collect())
    assert got == groups_of(rows)
    assert {501: 2, 502: 1}.items() <= {i: n for i, n, _ in got}.items()


def test_repeated_ids_and_no_rows(spark, tmp_path):
    df = spark.createDataFrame([(7, [1.0, 0.0]), (7, [0.0, 1.0]), (9, [0.1, 1.0])], SCHEMA)
    assert sorted(tuple(r) for r in vector_links.similar_vectors(df).collect()) == [(7, 0, 7), (7, 1, 7), (9, 1, 7)]
    assert vector_links.similar_vectors(df.limit(0)).collect() == []
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted((r.vec_id, r.kept) for r in vector_links.near_copies(spark, str(tmp_path)).collect()) == [(7, True), (7, True), (9, False)]
