import hashlib
import random

import numpy as np
import pytest

from tablescope.llm import repeated_spans
from tablescope.llm.suffix_sort import sorted_suffixes
from tests.llm.texts import SCHEMA, corpus, words


def brute_force(rows, length=100):
    seen, out = set(), []
    for i, text in sorted(rows):
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            window = b[s : s + length]
            if window in seen:
                gone[s : s + length] = True
            seen.add(window)
        edges = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        kept = bytes(np.frombuffer(b, np.uint8)[~gone]) if b else b""
        out.append((i, len(b), int(gone.sum()), edges, hashlib.sha256(kept).hexdigest()))
    return out


def digests(df, length=100):
    cut = repeated_spans.without_repeats(df, length).collect()
    return sorted((r.doc_id, len((r.text or "").encode()), len((r.text or "").encode()) - len(r.kept), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in cut)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_set_of_all_strings(spark, seed):
    rows = corpus(seed)
    assert digests(spark.createDataFrame(rows, SCHEMA).repartition(5)) == brute_force(rows)


@pytest.mark.parametrize("length", [50, 101, 400])
def test_other_lengths(spark, length):
    """Pairs of made-up texts that share just one string of that length."""
    rng = random.Random(length)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    shared = [letters(length) for _ in range(150)]
    rows = [(i, letters(500) + shared[i // 2] + letters(500)) for i in range(300)]
    rows += [(1000 + i, t) for i, t in corpus(6)]
    assert digests(spark.createDataFrame(rows, SCHEMA).repartition(5), length) == brute_force(rows, length)


def around_a_line(n):
    """Made-up texts that share a line, each with other text around it."""
    rng = random.Random(n)
    line = words(rng, 60)[:130]
    return [(i, f"{rng.getrandbits(300):x}{line}{rng.getrandbits(300):x}") for i in range(n)]


def test_stretches_around_a_frequent_line_do_not_meet(spark):
    rows = around_a_line(2500)
    df = spark.createDataFrame(rows, SCHEMA).repartition(16)
    compared = repeated_spans.compare_stretches(df, 100, 8, 4).where("seed is not null and at >= 0")
    assert max([r["count"] for r in compared.groupBy("seed").count().collect()], default=0) <= 2000
    assert digests(df) == brute_force(rows)


@pytest.mark.parametrize("at_once,in_all", [(1, 1), (3, 5), (1000, 2)])
def test_frequent_seeds_lose_no_repeats(spark, monkeypatch, at_once, in_all):
    monkeypatch.setattr(repeated_spans, "FREQUENT_AT_ONCE", at_once)
    monkeypatch.setattr(repeated_spans, "FREQUENT", in_all)
    rows = corpus(4) + [(1000 + i, t) for i, t in around_a_line(40)]
    assert digests(spark.createDataFrame(rows, SCHEMA).repartition(5)) == brute_force(rows)


def test_shards_of_any_size_keep_seeds_together(spark, monkeypatch):
    """Seed after seed, with the smallest shards there can be."""
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 1)
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = corpus(5) + [(1000 + i, t) for i, t in around_a_line(40)]
        assert digests(spark.createDataFrame(rows, SCHEMA).repartition(5)) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_texts_longer_than_a_chunk(spark, monkeypatch):
    rows = corpus(3, 20)
    rows += [(1000, "".join(t or "" for _, t in rows))]
    monkeypatch.setattr(repeated_spans, "CHUNK_BYTES", 700)
    data = np.frombuffer(rows[-1][1].encode(), np.uint8)
    parts = list(repeated_spans.document_stretches(data, np.array([0, len(data)]), 100))
    assert len(parts) > 3
    covered = np.concatenate([np.arange(s, s + n) for _, (start, count, *_) in parts for s, n in zip(start, count)])
    assert np.array_equal(np.sort(covered), np.arange(len(data) - 99))


def test_text_without_repeats_and_its_columns(spark):
    df = spark.createDataFrame([(1, "ü" * 80, 1), (2, "x" + "ü" * 80, 2), (None, "ü" * 80, 3)], SCHEMA + ", start int")
    got = repeated_spans.remove_repeats(df)
    assert got.columns == df.columns
    assert {r.start: r.text for r in got.collect()} == {1: "ü", 2: "x", 3: "ü" * 80}


def test_empty_table(spark):
    assert repeated_spans.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("memory,names_in_memory", [(1 << 20, 1 << 20), (64, 3)])
def test_suffix_order_and_shared_lengths(memory, names_in_memory):
    """Also with queues on disk and with names sorted by the same recursion."""
    rng = np.random.default_rng(5)
    for _ in range(60):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 70)), 0)
        runs = list(sorted_suffixes(text, 200, memory, names_in_memory))
        positions, shared = (np.concatenate(x).tolist() for x in zip(*runs))
        s = text.tolist()
        want = sorted(range(len(s)), key=lambda i: s[i:], reverse=True)
        assert positions == want
        for a, b, n in zip(want, want[1:], shared[1:]):
            assert s[a : a + n] == s[b : b + n] and s[a + n : a + n + 1] != s[b + n : b + n + 1]


def test_columns_of_any_name_survive(spark):
    passage = "a passage that stands in both texts, word for word, and is longer than one hundred bytes, as it has to be. "
    docs = spark.createDataFrame([(1, passage, "x", 5), (2, "first " + passage, "y", None)], "doc_id long, text string, removed string, kept int")
    got = {r.doc_id: (r.text, r.removed, r.kept) for r in repeated_spans.remove_repeats(docs).collect()}
    assert got == {1: (passage, "x", 5), 2: ("first ", "y", None)}
