"""The quality classifier and the language model."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import language_model, quality
from tests.llm.texts import SCHEMA, corpus


def test_quality_on_held_out_labels(spark, mid_dir):
    scores = quality.document_quality(spark, mid_dir)
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    held = scores.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"), F.avg(F.when(F.col("quality") == 1, F.col("predicted"))).alias("kept")
    ).first()
    assert held.right > 0.9 and held.kept > 0.97


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 0), (99999, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(quality.quality_score(spark, quality.fit_voters(docs, some))(F.col("text"))).collect()]
        assert len(scores) == len(corpus()) and all(s == 1 for s in scores)


@pytest.mark.parametrize("frequent", [10, 1_000_000])
def test_baseline_matches_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "MAX_WORDS", frequent)
    rows = corpus()
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 3 for w in t)
    n, v = sum(counts.values()), len(counts)
    df = spark.createDataFrame(rows, SCHEMA)
    got = language_model.score_texts(df, df.where("doc_id % 3 <> 0")).collect()
    assert len(got) == len(rows)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        assert r.score < 0


def test_predictions_sum_to_one():
    """After any context, known or not, whatever was pruned above it."""
    text = "".join(t or "" for _, t in corpus()).encode()
    grams, counts = np.unique(language_model.byte_grams(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0], return_counts=True)
    trie = language_model.ContextTrie(grams, counts)
    for context in (b"ertia", b"zzzzz", b"\0\0\0\0\0", b"qqthe"):
        after = (np.uint64(int.from_bytes(context)) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** trie.log10(after)).sum(), 1.0, rel_tol=1e-5)


@pytest.mark.parametrize("frequent", [0, 50, 4_000_000])
def test_rare_grams_count_beyond_the_broadcast(spark, monkeypatch, frequent):
    """Scores are those of the trie of all training text, however little is broadcast."""
    monkeypatch.setattr(language_model, "MAX_NODES", frequent)
    rows = corpus()

    def grams(text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        return language_model.byte_grams(data, np.array([0, len(data)]))[0]

    trie = language_model.ContextTrie(*np.unique(np.concatenate([grams(t) for i, t in rows if i % 3]), return_counts=True))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.score for r in language_model.score_texts(df, df.where("doc_id % 3 <> 0")).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert math.isclose(got[i], trie.log10(grams(text)).sum(), rel_tol=1e-9)


def test_language_model_without_training_text(spark):
    df = spark.createDataFrame([(1, "ab")], SCHEMA)
    r = language_model.score_texts(df, df.limit(0)).first()
    assert (r.n_known, r.train_tokens) == (0, 0) and math.isclose(r.score, -3 * math.log10(256))
