"""Every stage of the corpus pipeline against a plain version of what it promises."""

import os
import re
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tablescope.llm import quality
from tablescope.llm.frames import stage


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def without_earlier_strings(texts, length=100):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            if b[s : s + length] in seen:
                gone[s : s + length] = True
            seen.add(b[s : s + length])
        out[i] = bytes(x for x, g in zip(b, gone) if not g).decode("utf-8", "ignore")
    return out


def test_stages_one_after_the_other(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, steps = docs.columns, dict(corpus_pipeline.STAGES)
    seen = [{r.doc_id: r for r in docs.collect()}]
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, small_dir), "test-stage")
        assert docs.columns == columns
        rows = docs.collect()
        seen.append({r.doc_id: r for r in rows})
        assert len(rows) == len(seen[-1]) and set(seen[-1]) <= set(seen[-2])
    _, good, distinct, unlike, cut = seen

    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(small_dir, "labels.parquet")).collect()}
    assert np.mean([(i in good) == bool(q) for i, q in labels.items() if i in seen[0] and q is not None]) > 0.9

    first = {}
    for i in sorted(good):
        first.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", good[i].text or ""), i)
    assert set(distinct) == set(first.values())

    sets = {i: shingles(r.text) for i, r in distinct.items()}
    group = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if similar(sets[a], sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert links and len(unlike) == len({group[i] for i in unlike}) == len(set(group.values()))

    assert {i: r.text or "" for i, r in cut.items()} == without_earlier_strings({i: r.text for i, r in unlike.items()})
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text is not None)

    pieces = steps["best-fit packing"](spark, docs, small_dir).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length, filled = dict.fromkeys(cut, 0), {}
    for p in pieces:
        length[p.doc_id] += p.length
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert length == {i: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for i, r in cut.items()}
    assert max(filled.values()) <= 1024 and len(filled) <= -(-sum(length.values()) // 1024) + 1


def test_votes_match_a_plain_count_of_neighbours():
    """Fifteen nearest by cosine, each voting with the fourth power of its similarity."""
    rng = np.random.default_rng(3)
    terms = rng.random((70, quality.BUCKETS + 1)).astype(np.float32)
    voters = quality.Voters(terms[:40], rng.integers(0, 2, 40))
    got = voters.vote(terms, block=16)
    for row, score in zip(terms, got):
        z = voters.axes.T.astype(float) @ (row - voters.mean).astype(float)
        cosines = [float(z @ v / np.linalg.norm(z)) for v in voters.vectors.astype(float)]
        near = sorted(range(40), key=lambda i: -cosines[i])[: quality.NEIGHBOURS]
        weights = [max(cosines[i], 1e-3) ** quality.SHARPNESS for i in near]
        assert abs(score - sum(w * voters.labels[i] for w, i in zip(weights, near)) / sum(weights)) < 1e-3
