import numpy as np
from pyspark.sql import functions as F

from tablescope.functions.quantiles import exact_quantiles


def test_small_groups_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [("a", float(x)) for x in rng.integers(0, 20, 101)] + [("b", float(x)) for x in rng.normal(size=64)]
    rows += [("c", 1.0), ("c", 2.0), ("c", 3.0), ("c", 10.0), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], ["q1", "med", "q3"]).collect()}
    for k in "abc":
        vals = np.array([v for kk, v in rows if kk == k])
        for name, p in [("q1", 25), ("med", 50), ("q3", 75)]:
            assert abs(out[k][name] - np.percentile(vals, p)) < 1e-9
    assert out["c"]["med"] == 2.5 and out["c"]["q1"] == 1.75 and out["c"]["q3"] == 4.75
    assert out["d"]["n"] == 0 and out["d"]["med"] is None


def test_sketch_bracket_is_exact_on_large_group(spark):
    # accuracy far below the group size forces the two-pass bracket path
    df = spark.range(0, 20011).select(F.lit("g").alias("k"), ((F.col("id") * 7919) % 20011 / 3.0).alias("v"))
    vals = np.arange(20011) / 3.0
    out = exact_quantiles(df, ["k"], "v", [0.1, 0.5, 0.9], accuracy=100, few_groups=True).collect()[0]
    for name, p in [("q0", 10), ("q1", 50), ("q2", 90)]:
        assert abs(out[name] - np.percentile(vals, p)) < 1e-9


def test_ties_inside_bracket(spark):
    df = spark.range(0, 5000).select(F.lit(1).alias("k"), (F.col("id") % 3).cast("double").alias("v"))
    vals = np.array([i % 3 for i in range(5000)], dtype=float)
    for few in (True, False):
        out = exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], accuracy=50, few_groups=few).collect()[0]
        assert [out["q0"], out["q1"], out["q2"]] == [float(np.percentile(vals, p)) for p in (25, 50, 75)]


def test_one_group_holds_most_rows(spark):
    # values of very different size, both signs, zero, neighbours that differ in the last digit, a null key
    rng = np.random.default_rng(3)
    hot = np.concatenate([rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, 3000), [0.0] * 50, np.nextafter(2.5, 3) * np.ones(40), 2.5 * np.ones(40)])
    groups = {"hot": hot, "one": np.array([7.25]), None: rng.normal(size=20), "two": np.array([-1.0, 4.0])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    out = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    assert set(out) == set(groups)
    for k, vs in groups.items():
        assert out[k]["n"] == len(vs)
        for i, p in enumerate(probs):
            want = float(np.quantile(vs, p))
            assert abs(out[k][f"q{i}"] - want) <= 1e-12 * abs(want)


def test_no_row_is_dealt_by_the_group_alone(spark):
    df = spark.range(1000).selectExpr("id % 2 as k", "cast(id as double) as v")
    plan = exact_quantiles(df, ["k"], "v", [0.5])._jdf.queryExecution().executedPlan().toString()
    by_group = [line for line in plan.splitlines() if "Exchange hashpartitioning(k" in line and "v#" in line]
    assert not by_group
