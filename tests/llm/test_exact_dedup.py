import hashlib
import re

import pytest

from tablescope.llm import exact_dedup as dedup
from tests.llm.texts import SCHEMA, corpus


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_match_a_plain_grouping(spark):
    rows = corpus()
    groups = {}
    for i, t in rows:
        groups.setdefault(normalised(t), []).append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = dedup.duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == want


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(dedup, "MAX_BITS", 1 << 19)
    rows = [(i, f"text {i % 900}") for i in range(1000)]
    got = dedup.duplicate_groups(spark.createDataFrame(rows, SCHEMA)).where("kept").count()
    assert got == 900


def test_drop_keeps_columns_and_first_rows(spark):
    rows = [(5, "a  b", "x"), (2, "a b", "y"), (2, "a b", "y"), (9, None, "z"), (None, "", "n"), (7, "c", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, `__spans` string")
    got = dedup.drop_exact_duplicates(df)
    assert got.columns == df.columns
    assert sorted(tuple(r) for r in got.collect()) == [(2, "a b", "y"), (7, "c", None), (9, None, "z")]


@pytest.mark.parametrize("operator", [dedup.duplicate_groups, dedup.drop_exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
