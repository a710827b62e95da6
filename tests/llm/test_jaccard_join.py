import tracemalloc

import numpy as np

from tablescope.llm import jaccard_join
from tests.llm.texts import SCHEMA, corpus


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {(i, len(s), find(i)) for i, s in sets.items()}


def test_matches_all_pairs(spark):
    rows = corpus(n=90)
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute_force(rows)


def test_chains_that_leave_the_pivot(spark):
    """Each text resembles the next one only, so most links do not touch the smallest member."""
    base = [f"w{i}" for i in range(400)]
    rows = [(k, " ".join(base[k * 20 : k * 20 + 200])) for k in range(10)]
    rows += [(20 + k, " ".join(base[:60] + [f"own{k}x{i}" for i in range(150)])) for k in range(12)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {tuple(r) for r in got} == brute_force(rows)


def test_drop_keeps_one_of_each_group(spark):
    rows = corpus()
    df = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA + ", n string")
    got = jaccard_join.drop_near_duplicates(df)
    assert got.columns == df.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted({g for _, _, g in brute_force(rows)})


def test_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_an_id_with_several_texts_is_linked_by_any(spark):
    text = [f"w{i}" for i in range(31)]
    rows = [(5, "a few words"), (5, " ".join(text)), (7, " ".join(text[:-1] + ["other"])), (8, "nothing alike in this one")]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == [(5, 1, 5), (5, 27, 5), (7, 27, 5), (8, 1, 8)]


def test_blocks_miss_no_pair(spark, monkeypatch):
    """Groups of copies that were each changed elsewhere, dealt over many small blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    rows = []
    for k in range(30):
        w = [f"w{i}" for i in range(150)]
        for i in range(k % 5):
            w[(37 * k + 29 * i) % 150] = f"own{k}x{i}"
        rows.append((k, " ".join(w)))
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r) for r in got} == brute_force(rows)


def test_texts_with_many_partners_meet_them_in_one_place(spark, monkeypatch):
    pairs = [(a, b) for a in range(12) for b in range(a)] + [(101, 100)]
    df = spark.createDataFrame(pairs, "a long, b long").repartition(4)
    met = jaccard_join.meeting_places(df).collect()
    assert sorted((r.a, r.b) for r in met) == sorted(pairs)
    assert len({(r.cell, i) for r in met for i in (r.a, r.b)}) == 14  # each text moves once
    monkeypatch.setattr(jaccard_join, "TOGETHER", 3)
    met = jaccard_join.meeting_places(df).collect()
    assert sorted((r.a, r.b) for r in met) == sorted(pairs)
    assert len({r.cell for r in met}) > 2  # a large family is dealt over several tasks


def test_signatures_tell_long_texts_apart():
    random = np.random.default_rng(5)
    for n in (300, 3000, 12_000):
        a, b = (np.unique(random.integers(0, 1 << 63, n, dtype=np.uint64)) for _ in range(2))
        near = np.unique(np.concatenate([a[: int(0.9 * n)], b[: int(0.08 * n)]]))  # 0.83 alike, another number of elements
        x, y, z = (np.array([jaccard_join.signature(s, 75)], object) for s in (a, b, near))
        size, other = np.array([len(a)]), np.array([len(near)])
        assert not jaccard_join.may_link(x, y, size, np.array([len(b)]), 75)[0]
        assert jaccard_join.may_link(x, z, size, other, 75)[0] and jaccard_join.may_link(z, x, other, size, 75)[0]


def test_signatures_tell_near_misses_from_links():
    """Texts made from one template that differ a little too much: 322 of 396 shingles shared."""
    random = np.random.default_rng(11)
    shared = random.integers(0, 1 << 63, 396, dtype=np.uint64)
    sets = [np.sort(np.concatenate([shared[:322], random.integers(0, 1 << 63, 74, dtype=np.uint64)])) for _ in range(40)]
    signs = np.array([jaccard_join.signature(s, 75) for s in sets], object)
    i, j = np.triu_indices(len(sets), 1)
    n = np.full(len(i), 396)
    assert jaccard_join.may_link(signs[i], signs[j], n, n, 75).mean() < 0.1
    near = np.array([jaccard_join.signature(np.sort(np.concatenate([s[:366], random.integers(0, 1 << 63, 30, dtype=np.uint64)])), 75) for s in sets], object)
    assert jaccard_join.may_link(signs, near, n[:40], n[:40], 75).all()


def test_many_signatures_are_compared_in_little_memory():
    random = np.random.default_rng(3)
    one = jaccard_join.signature(np.unique(random.integers(0, 1 << 63, 30_000, dtype=np.uint64)), 75)
    x, n = np.array([one] * 20_000, object), np.full(20_000, 30_000)
    tracemalloc.start()
    assert jaccard_join.may_link(x, x, n, n, 75).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
