import hashlib

import numpy as np
import pytest

from tablescope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, entries=256, rounds=4):
    """The same codes by full scans in Python's integers."""
    kept = sorted((i, [int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v], label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(4)]
    books = [[list(x) for x in part[:entries]] for part in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(parts, books):
            codes = [nearest(x, book)[1] for x in part]
            for k in range(len(book)):
                own = [x for x, c in zip(part, codes) if c == k]
                if own:
                    book[k] = [sum(v) // len(own) for v in zip(*own)]
    found = [[nearest(x, book) for x in part] for part, book in zip(parts, books)]
    return {i: ("".join(f"{found[p][n][1]:02x}" for p in range(4)), sum(found[p][n][0] for p in range(4))) for n, (i, _, _) in enumerate(kept)}, books


@pytest.mark.parametrize("size", [1.0, 3e6])
def test_codes_equal_full_scans(spark, size):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 12)) * size
    rows = [(i, (centres[i % 30] + 0.4 * size * rng.normal(size=12)).tolist(), None if i % 9 == 0 else i % 3) for i in range(400)]
    rows[5] = (5, rows[6][1], 1)
    rows += [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 2), (903, [1.0, float("inf")] + [0.0] * 10, None)]
    want, books = plain(rows, 60)
    coded, found = vector_codes.encode(spark.createDataFrame(rows, SCHEMA).repartition(4), 60)
    assert [[[int(v) for v in e] for e in part] for part in found] == books
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert got == {i: (c, e if e < 2**63 else None) for i, (c, e) in want.items()}


def test_bounds_spare_distances():
    rng = np.random.default_rng(8)
    x = np.floor(1024 * (rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.05 * rng.normal(size=(3000, 16))))
    books = [x[:64]]
    state = vector_codes._fresh(len(x), 8)[0]
    work = []
    for _ in range(4):
        history = vector_codes.History(books)
        work.append(history.assign(x, state))
        assert (state["code"] == vector_codes.squares(x, books[-1]).argmin(axis=1)).all()
        books = [*books, np.array([np.floor(x[state["code"] == k].mean(axis=0)) if (state["code"] == k).any() else e for k, e in enumerate(books[-1])])]
    assert work[0] >= x.shape[0] * 64 and max(work[2:]) < 0.6 * work[0]


def test_other_lengths_few_and_no_vectors(spark, tmp_path):
    rows = [(3, [0.5] * 6, None), (4, [0.5] * 5, None), (9, [0.25] * 6, None), (9, [0.25] * 6, 4), (10, [], 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = sorted((tuple(r) for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()), key=str)
    entries = ",".join(["512,512", "256,256", "256,256"] * 2 + ["512", "256", "256"] * 2)
    digest = hashlib.sha256(entries.encode()).hexdigest()
    assert got == [(10, None, None, 0, digest), (3, "00000000", 0, 0, digest), (4, None, None, 0, digest), (9, "01010101", 0, 0, digest), (9, "01010101", 0, 0, digest)]
    assert vector_codes.encode(df.limit(0))[0].collect() == []
