"""Quality, profile and preparation operators on one small table worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tablescope.jobs import tables
from tablescope.operators import charts, classify, findings, profile, quality
from tablescope.plans.dashboard import auto_chart

NAN = float("nan")


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (1, "north", 10.0, 1, "2024-01-05", True),
        (2, "north", NAN, 0, "2024-01-06", True),
        (3, "south", 30.0, 1, "2024-01-07", None),
        (4, "south", None, None, None, None),
        (5, None, 20.0, 1, "2024-13-01", False),
        (5, None, 20.0, 1, "2024-13-01", False),
    ]
    return spark.createDataFrame(rows, "sale_id int, region string, price double, bought int, sale_date string, open boolean").repartition(3)


def test_dataset_stats(sales):
    r = quality.dataset_stats(sales).first()
    assert (r.n_rows, r.n_columns, r.missing_cells) == (6, 6, 8)
    assert (r.numeric_columns, r.categorical_columns, r.datetime_columns, r.other_columns) == (["sale_id", "price", "bought"], ["region", "sale_date"], [], ["open"])


def test_missing_by_column(sales):
    got = {tuple(r) for r in quality.missing_by_column(sales).collect()}
    assert got == {("region", 2, 33.3, 5.56), ("price", 2, 33.3, 5.56), ("bought", 1, 16.7, 2.78), ("sale_date", 1, 16.7, 2.78), ("open", 2, 33.3, 5.56)}
    assert quality.missing_by_column(sales.select("sale_id")).isEmpty()


def test_drop_duplicates(spark, sales):
    assert sorted(r.sale_id for r in quality.drop_duplicates(sales).collect()) == [1, 2, 3, 4, 5]
    odd = spark.createDataFrame([(NAN, None)] * 3 + [(0.0, "a")], "x double, y string")
    assert quality.drop_duplicates(odd).count() == 2
    maps = spark.createDataFrame([({"a": 1, "b": 2},), ({"b": 2, "a": 1},), ({"a": 1},)], "m map<string,int>")
    assert quality.drop_duplicates(maps).count() == 2


def test_impute_missing(sales):
    # medians of 10, 20, 20, 30 and 0, 1, 1, 1, 1; north and south tie, 2024-13-01 occurs twice
    got = {r.sale_id: (r.region, r.price, r.bought, r.sale_date, r.open) for r in quality.impute_missing(sales).collect()}
    assert got[4] == ("south", 20.0, 1, "2024-13-01", None) and got[2] == ("north", 20.0, 0, "2024-01-06", True) and got[5][0] == "north"


def test_column_catalog(sales):
    got = {r.column_name: (r.ordinal, r.data_type, r.is_numeric, r.is_datetime, r.n_distinct, r.n_missing, r.n_rows) for r in profile.column_catalog(sales).collect()}
    assert got["price"] == (3, "double", True, False, 3, 2, 6) and got["region"] == (2, "string", False, False, 2, 2, 6)
    assert got["open"] == (6, "boolean", False, False, 2, 2, 6)


def test_column_samples(sales):
    got = {}
    for r in profile.column_samples(sales, "sale_id", k_first=3, k_distinct=2).orderBy("position").collect():
        got.setdefault((r.column_name, r.kind), []).append(r.value)
    assert got["region", "first"] == ["north", "north", "south"] and got["region", "distinct"] == ["north", "south"]
    assert got["price", "first"] == ["10.0", "30.0", "20.0"] and got["bought", "distinct"] == ["1", "0"]


def test_column_roles(sales):
    got = {r.column_name: (r.role, r.is_binary, r.is_id_like, r.datetime_name) for r in profile.column_roles(sales, low_cardinality=3).collect()}
    assert got == {
        "sale_id": ("numerical", False, True, False), "region": ("categorical", True, False, False), "price": ("categorical (low cardinality numeric)", False, False, False),
        "bought": ("categorical (low cardinality numeric)", True, False, False), "sale_date": ("categorical", False, False, True), "open": ("categorical", True, False, False),
    }


def test_detect_datetime(sales):
    assert [tuple(r) for r in profile.detect_datetime(sales).collect()] == [("sale_date", 5, 3, False)]
    assert [tuple(r) for r in profile.detect_datetime(sales.where("sale_id < 4")).collect()] == [("sale_date", 3, 3, True)]


def test_category_overview(sales):
    got = {(r.part, r["rank"], r.value, r["count"], r.pct) for r in charts.category_overview(sales).collect()}
    assert got == {("bar", 1, "north", 2, None), ("bar", 2, "south", 2, None), ("pie", 1, "north", 2, 50.0), ("pie", 2, "south", 2, 50.0)}


def test_auto_chart(spark):
    df = spark.range(20).selectExpr("id as row_id", "if(id < 5, 'north', 'south') as region", "cast(id as double) as price")
    rows = auto_chart(df, "sales", "region", "price", "auto", "mean", "row_id").orderBy("label").collect()
    assert [(r.chart_type, r.title, r.label, r.value) for r in rows] == [("bar", "price by region", "north", 2.0), ("bar", "price by region", "south", 12.0)]


def test_insights(sales):
    got = findings.insights(sales, k=9).orderBy("rank").collect()
    kinds = [r.kind for r in got]
    assert got[0].details == "The dataset has 6 rows and 6 columns." and got[1].details == "The average price is 20.00."
    assert kinds[-1] == "filler" and "group_average" in kinds and [r["rank"] for r in got] == list(range(1, 10))
    assert "By region, south has the highest average price (30.00) and north the lowest (10.00)." in {r.details for r in got}


def test_features_for_training(spark, sales):
    medians = classify.feature_medians(sales, ["price", "bought"])
    assert medians == {"price": 20.0, "bought": 1.0}
    filled = classify.impute_features(sales, ["price", "bought"], medians, prefix="f_")
    assert {(r.sale_id, r.f_price, r.f_bought) for r in filled.collect()} == {(1, 10.0, 1.0), (2, 20.0, 0.0), (3, 30.0, 1.0), (4, 20.0, 1.0), (5, 20.0, 1.0)}
    hashed = classify.row_hash(spark.range(1000), [F.col("id")])
    first = [r.h for r in classify.cap_rows(hashed, 10).collect()]
    assert sorted(first) == sorted(r.h for r in hashed.collect())[:10]


def test_split_takes_a_fifth_of_each_class(spark):
    df = classify.row_hash(spark.range(103).selectExpr("id", "if(id < 11, 'rare', 'common') as y"), [F.col("id")])
    counts = {(r.y, r.split): r["count"] for r in classify.hash_split(df, F.col("y")).groupBy("y", "split").count().collect()}
    assert counts == {("rare", "test"): 3, ("rare", "train"): 8, ("common", "test"): 19, ("common", "train"): 73}
    again = classify.hash_split(df.repartition(7), F.col("y"))
    assert again.join(classify.hash_split(df, F.col("y")), ["id", "split"]).count() == 103


def test_models_learn_a_threshold(spark):
    # the label follows x alone; noise has nothing to tell
    rows = spark.range(300).selectExpr("id", "cast(id * 37 % 300 as double) as x", "cast(id * 101 % 7 as double) as noise").selectExpr("*", "if(x < 120, 'no', 'yes') as churn")
    p = classify.prepare(rows.select("x", "noise", "churn", "id"), "churn", [F.col("id")])
    trained = [classify.train_random_forest(p, trees=10, depth=3), classify.train_gradient_boosting(p, stages=5, depth=2), classify.train_logistic_regression(p, 100)]
    for t in trained:
        t.metrics = classify.model_metrics(t).first().asDict()
        assert t.metrics["accuracy"] >= 93 and t.metrics["recall"] == t.metrics["accuracy"]
    drivers = classify.feature_importance(spark, p, trained).orderBy("rank").collect()
    assert drivers[0].feature == "x" and abs(sum(r.importance for r in drivers) - 100) < 0.3
    board = classify.leaderboard(spark, trained).orderBy("rank").collect()
    assert [r["rank"] for r in board] == [1, 2, 3] and [r.is_best for r in board] == [True, False, False]
    assert classify.best_model(trained).name == board[0].model


def test_rates_by_arrival_month(spark, tmp_path):
    # one month written in every way, then texts that name no day and rates that are missing
    march = ["2023-03-05", "2023-03-05 10:11:12", "2023-03-05T10:11:12.5", "05/03/2023", "March 5, 2023", "mARCH 31, 2023"]
    junk = ["TBD", "", "31/02/2023", "0000-00-00", "2023-02-30", " 2023-03-05", "Mar 5, 2023", "March 32, 2023", "2023-03-05 25:00:00", None]
    rows = [(d, float(i)) for i, d in enumerate(march)] + [(d, 99.0) for d in junk] + [("12/04/2023", -2.0), ("2023-04-01", NAN), ("2023-05-01", None)]
    spark.createDataFrame(rows, "arrival_date string, adr double").write.parquet(str(tmp_path / "bookings.parquet"))
    got = {(str(r.arrival_month), r.mean_adr, r.n_rows) for r in tables.adr_by_arrival_month(spark, str(tmp_path)).collect()}
    assert got == {("2023-03-01", 2.5, 6), ("2023-04-01", -2.0, 1)}
