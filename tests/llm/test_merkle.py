import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tablescope.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prove(nodes, fanout):
    """Root and, per node, what stands beside its way up, by walking each tree as it is defined."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k - k % fanout
            ways[i].append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + fanout])))
            at[i] = k // fanout
        nodes = [digest("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0], ways


def expected(rows, fanout):
    trees = {}
    for tree, i, leaf, claim in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        trees.setdefault(tree, []).append((i, leaf, claim))
    tops = {t: prove([leaf for _, leaf, _ in v], fanout) for t, v in trees.items()}
    root, over = prove([top for top, _ in tops.values()], fanout)
    out = []
    for (tree, leaves), last in zip(trees.items(), over):
        for (i, leaf, claim), way in zip(leaves, tops[tree][1]):
            for left, right in way + last:
                claim = digest(left + claim + right)
            out.append((i, leaf, tops[tree][0], root, digest("".join(a + b for a, b in way + last)), claim, claim == root))
    return sorted(out)


@pytest.mark.parametrize("fanout,levels", [(2, 2), (2, 14), (3, 1)])
def test_manifest_matches_trees_walked_one_by_one(spark, fanout, levels):
    rng = random.Random(4)
    names = ["en"] * 45 + ["é", "z", None, "", "fr", "fr", "fr", None]
    rows = [(rng.choice(names), i, digest(str(i))) for i in range(90)] + [("solo", 200, digest("a")), ("en", 5, digest("again"))]
    rows = [(*r, digest("x") if r[1] % 7 == 0 else r[2]) for r in rows]
    df = spark.createDataFrame(rows, "tree string, id long, leaf string, claim string").repartition(5)
    got = sorted(tuple(r) for r in merkle.manifest(df, fanout, levels).collect())
    assert got == expected(rows, fanout)


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(None, 1, digest("a"), digest("b"))], "tree string, id long, leaf string, claim string")
    assert [tuple(r) for r in merkle.manifest(df).collect()] == [(1, digest("a"), digest("a"), digest("a"), digest(""), digest("b"), False)]
    assert merkle.manifest(df.limit(0)).collect() == []


def test_row_digest_states_lengths_and_nulls(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(merkle.row_digest([F.col(c) for c in row.columns])).first()[0] == digest("1:7-2:é0:")


def test_documents_with_altered_lengths_fail(spark, tmp_path):
    import zlib

    docs = [(i, f"s{i % 3}", ["en", "de", None][i % 3], None if i % 5 == 0 else i, "text " * i) for i in range(1, 80)]
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars int, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in merkle.document_manifest(spark, str(tmp_path)).collect()}

    def part(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    assert len(got) == len(docs)
    for d in docs:
        assert got[d[0]].leaf == digest("".join(map(part, d)))
        assert got[d[0]].verified == (zlib.crc32(str(d[0]).encode()) % 7 != 0 or d[3] is None)
