"""Choosing columns and encoding labels, on small frames with answers worked out by hand."""

import pytest

from tablescope.operators import classify, findings, profile

NAN = float("nan")


def test_distinct_values_are_counted_up_to_the_bound(spark):
    df = spark.range(200).selectExpr(
        "id", "cast(id % 64 as string) as full", "cast(id % 65 as string) as over", "if(id < 100, '', null) as blank",
        "cast(null as string) as none", "if(id % 3 = 0, double('nan'), if(id % 2 = 0, 0.0D, -0.0D)) as zero",
    ).repartition(7)
    assert profile.bounded_cardinalities(df)[0] == {"id": 65, "full": 64, "over": 65, "blank": 1, "none": 0, "zero": 1}
    assert profile.bounded_cardinalities(df, ["full"], most=15)[0] == {"full": 16}
    assert profile.bounded_cardinalities(df.limit(0), ["id", "none"])[0] == {"id": 0, "none": 0}


def test_choosing_columns_shuffles_no_values(spark):
    df = spark.range(50_000).selectExpr("id", "sha2(string(id), 256) as text")
    row = df.select("*").repartition(4)
    assert profile.bounded_cardinalities(row)[0] == {"id": 65, "text": 65}
    assert findings.segment_columns(df, findings.column_cardinalities(df)) == []


@pytest.mark.parametrize("rows,schema,want", [
    # a target's name beats a 0/1 column; eleven classes are too many; missing values don't count
    ([(0, "a"), (1, "b"), (1, None)], "flag int, outcome string", ("outcome", 1, 2)),
    ([(i % 2, f"c{i}") for i in range(11)], "flag int, outcome string", ("flag", 2, 2)),
    ([(1, "u"), (2, "v"), (2, None)], "one_two int, word string", ("word", 3, 2)),
    ([(0.0, "u"), (1.0, "v"), (NAN, "w")], "flag double, word string", ("flag", 2, 2)),
    ([(5, "u"), (6, "v"), (7, "w")], "n int, word string", (None, None, None)),
])
def test_target_rules(spark, rows, schema, want):
    assert classify.detect_target(spark.createDataFrame(rows, schema)) == want


def test_segments_and_skew(spark):
    # group c holds under 5% of rows; x and y tie for the lowest mean, the smaller name wins
    rows = [("a", 9.0, 1)] * 20 + [("x", 1.0, 1)] * 10 + [("y", 1.0, 0)] * 10 + [("c", 99.0, None)] * 2 + [(None, 5.0, None)] * 8
    df = spark.createDataFrame(rows, "region string, price double, flag int")
    assert {tuple(r) for r in findings.segment_extremes(df).collect()} == {("region", "highest", "a", 9.0, 20), ("region", "lowest", "x", 1.0, 10)}
    assert [tuple(r) for r in findings.binary_skew(df).collect()] == [("flag", "1", 75.0)]


def test_labels_of_many_values(spark):
    df = spark.range(3000).selectExpr("if(id % 10 = 9, null, concat('v', id)) as y").repartition(5)
    want = {v: float(i) for i, v in enumerate(sorted(f"v{i}" for i in range(3000) if i % 10 != 9))}
    rows = classify.encode_label(df, "y").collect()
    assert len(rows) == 3000 and {r.y: r.label for r in rows if r.y is not None} == want
    assert {(r.label, r.n_classes) for r in rows if r.y is None} == {(None, None)} and {r.n_classes for r in rows if r.y is not None} == {2700}
    with pytest.raises(ValueError):
        classify.class_labels(df, "y")


def test_deviation_of_integers_of_every_size(spark):
    rows = [(-(2**63), 2**32 - 1, 7), (2**63 - 1, 2**32, 7), (0, 2**32 + 1, None), (None, None, None)]
    df = spark.createDataFrame(rows, "wide bigint, edge bigint, same int").repartition(3)
    got = {r.column_name: r.stddev for r in profile.numeric_summary(df).collect()}
    assert got["edge"] == 1.0 and got["same"] == 0.0 and abs(got["wide"] / 9.223372036854775e18 - 1) < 1e-12
