"""Hand-worked answers for labels, risk bands, deviations, dashboards and odd workbooks."""

from tablescope.jobs import models
from tablescope.operators import classify, profile
from tablescope.streaming import sessions as stream


def test_every_class_gets_its_own_label(spark):
    df = spark.createDataFrame([(f"c{i:02d}",) for i in range(13)] * 2, "y string")
    assert {(r.y, r.label) for r in classify.encode_label(df, "y").collect()} == {(f"c{i:02d}", float(i)) for i in range(13)}


def test_risk_bands_leave_out_rows_without_lead_time(spark, tmp_path):
    spark.createDataFrame([(None,), (400,), (200,), (3,), (None,)], "lead_time int").write.parquet(str(tmp_path / "bookings.parquet"))
    assert {r["category"].split()[0]: r["count"] for r in models.bookings_lead_time_risk(spark, str(tmp_path)).collect()} == {"High": 1, "Moderate": 1, "Low": 1}


def test_deviation_of_large_integers(spark):
    base = 9_007_199_254_740_993
    df = spark.createDataFrame([(base + i,) for i in range(10)] + [(None,)], "k bigint")
    for n in (1, 7):
        assert profile.numeric_profile(df.repartition(n)).first()["stddev"] == 3.03


def test_deviation_of_large_integers_after_many_nulls(spark):
    base = 9_007_199_254_740_993
    df = spark.range(0, 3010, 1, 1).selectExpr(f"if(id < 3000, null, {base} + id) as k")
    assert profile.numeric_profile(df).first()["stddev"] == 3.03


def test_first_delivery_in_any_order(spark):
    rows = [(1, 5, "late"), (1, 2, "first"), (2, 9, None)]
    for order in (rows, rows[::-1]):
        got = stream.first_deliveries(spark.createDataFrame(order, "session_id long, ingested_at int, device string"))
        assert sorted(tuple(r) for r in got.collect()) == [(1, 2, "first"), (2, 9, None)]
