"""Hand-checkable cases for the operators, on small frames built by the tests."""

import pytest
from pyspark.sql import functions as F

from tablescope.operators import charts, classify, profile, quality, text


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_quality_score_scales(spark):
    # 100 rows x 10 columns with 10 missing cells and no duplicates scores 30
    rows = [tuple([i] + [None if (i < 10 and c == 0) else float(i * 10 + c) for c in range(9)]) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"c{c} double" for c in range(9)))
    assert one(quality.quality_record(df))["quality_score"] == 30.0
    # 100 rows, nothing missing, one duplicate scores 70
    rows = [(i,) for i in range(99)] + [(0,)]
    r = one(quality.quality_record(spark.createDataFrame(rows, "a long")))
    assert (r["duplicate_rows"], r["quality_score"], r["report_band"], r["chat_band"]) == (1, 70.0, "moderate", "Good")
    assert r["log"] == ["Detected 1 duplicate rows."]


def test_duplicates_treat_null_and_nan_as_equal(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, None, float("nan")), (2, 1, 1.0)], "a long, b long, c double")
    assert tuple(one(quality.duplicate_rows(df))) == (1, 2)


def test_numeric_profile_small(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)], "x double, empty double")
    rows = {r["column_name"]: r for r in profile.numeric_profile(df).collect()}
    x = rows["x"]
    assert (x["mean"], x["median"], x["min"], x["max"], x["stddev"]) == (4.0, 2.5, 1.0, 10.0, 4.08)
    e = rows["empty"]
    assert (e["n_missing"], e["mean"], e["median"], e["min"], e["max"], e["stddev"]) == (4, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("z",), ("z",), ("a",), ("a",), ("b",), (None,)], "s string")
    r = one(profile.categorical_profile(df))
    assert (r["n_missing"], r["n_distinct"], r["mode"]) == (1, 3, "a")


def test_pie_of_equal_values(spark):
    df = spark.createDataFrame([(f"v{i}",) for i in range(10)], "s string")
    out = charts.pie_shares(df, "s", 8).collect()
    assert len(out) == 8 and all(r["value"] == 12.5 for r in out)
    assert [r["name"] for r in out] == [f"v{i}" for i in range(8)]


def test_integer_histogram_of_1_to_100(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 101)], "x int")
    out = charts.histogram_integer(df, "x").orderBy("lo").collect()
    assert [r["count"] for r in out] == [10] * 10
    assert out[0]["label"] == "1 – 11" and out[-1]["label"] == "91 – 101"


def test_float_histogram_of_a_constant(spark):
    df = spark.createDataFrame([(1.5,), (1.5,)], "x double")
    out = charts.histogram_float(df, "x").collect()
    assert [(r["label"], r["count"]) for r in out] == [("1.40 – 1.60", 2)]


def test_box_summary_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (float("nan"),)], "x double")
    assert tuple(one(charts.box_summary(df, "x"))) == (1.0, 1.75, 2.5, 4.75, 10.0)


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(2.0, 1.0, 5.0), (5.0, 2.0, 5.0), (None, 4.0, 5.0), (4.0, 3.0, 5.0)], "a double, b double, k double")
    m = {(r["x"], r["y"]): r["value"] for r in charts.correlation_matrix(df).collect()}
    assert m[("a", "b")] == m[("b", "a")] == 0.655
    assert m[("k", "k")] == 0.0 and m[("a", "k")] == 0.0 and m[("a", "a")] == 1.0


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(0.39,), (0.4,), (0.8,), (0.81,)], "p double")
    out = {r["category"]: (r["count"], r["pct"]) for r in classify.risk_distribution(df, F.col("p")).collect()}
    assert out == {"Low Risk": (1, 25.0), "Moderate Risk": (2, 50.0), "High Risk": (1, 25.0)}


def test_metrics_zero_division(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    r = one(classify.classification_metrics(df))
    assert (r["accuracy"], r["precision"], r["recall"], r["f1"]) == (50.0, 25.0, 50.0, 33.3)


@pytest.mark.parametrize(
    "q,intent",
    [("How many rows?", "row_count"), ("are they null", "greeting"), ("zzz", "general"), ("", "general"), (None, "general"),
     ("  \n WHAT IS the data TYPE of x?\t", "data_types"), ("　Show me a chart　", "charts")],
)
def test_intents(spark, q, intent):
    df = spark.createDataFrame([(q,)], "q string")
    assert one(text.tag_questions(df, "q"))["intent"] == intent


def test_guards_decline(spark):
    assert classify.guard_reason(49, 2, 3) is not None
    assert classify.guard_reason(100, 11, 3) is not None
    assert classify.guard_reason(100, 2, 0) is not None
    assert classify.guard_reason(100, 2, 1) is None
