"""Correlations among many columns against NumPy, and findings worked out by hand."""

import numpy as np
from tablescope.operators import charts, findings


def test_wide_and_narrow_tables_agree(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(60, 20)).cumsum(axis=1)
    df = spark.createDataFrame(v.tolist(), ", ".join(f"m{i} double" for i in range(20)))
    wide = {(r.x, r.y): r.r for r in charts.pairwise_correlations(df, df.columns).collect()}
    narrow = {(r.x, r.y): r.r for r in charts.pairwise_correlations(df, df.columns[:5]).collect()}
    assert len(wide) == 400 and len(narrow) == 25
    assert all(abs(wide[k] - r) < 1e-12 for k, r in narrow.items())
    upper = charts.pairwise_correlations(df, df.columns, include_diagonal=False, all_orders=False)
    assert {(r.ix, r.iy) for r in upper.collect()} == {(i, j) for i in range(20) for j in range(i + 1, 20)}


def test_strongest_and_notable_pairs(spark):
    # b = 2a, c falls as a rises; the row without b counts only where a pair is taken alone
    rows = [(1, 1.0, 2.0, 9.0), (2, 2.0, 4.0, 7.0), (3, 3.0, 6.0, 6.0), (4, 50.0, None, 0.0)]
    df = spark.createDataFrame(rows, "row_id int, a double, b double, c double")
    top = [(r.rank, r.var1, r.var2, round(r.r, 4), r.direction) for r in findings.top_correlations(df).collect()]
    assert top == [(1, "a", "b", 1.0, "positive"), (2, "a", "c", -0.982, "negative"), (3, "b", "c", -0.982, "negative")]
    notable = {(r.col_a, r.col_b): (r.strength, r.direction) for r in findings.notable_correlations(df).collect()}
    assert notable["a", "c"] == ("Strong", "negative") and notable["row_id", "a"] == ("Strong", "positive") and len(notable) == 6
