"""Change-feed merge: order, batching and reruns never change the current table."""

import os

from pyspark.sql import functions as F

from tablescope.operators.versions import latest_versions, read_current, upsert_latest
from tablescope.session import new_work_dir


def rows(df):
    def norm(x):
        return "NaN" if isinstance(x, float) and x != x else x

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_batches_in_any_order_and_reruns(spark, small_dir):
    feed = spark.read.parquet(os.path.join(small_dir, "bookings.parquet"))
    whole = rows(latest_versions(feed, ["booking_id"], "updated_at"))
    newer = feed.where(F.col("updated_at") >= "2023-06-01")
    older = feed.where(F.col("updated_at") < "2023-06-01")
    target = new_work_dir(spark, "t_upsert")
    upsert_latest(spark, newer, target, ["booking_id"], "updated_at")
    upsert_latest(spark, older, target, ["booking_id"], "updated_at")  # older versions arrive late
    assert rows(read_current(spark, target)) == whole
    upsert_latest(spark, feed, target, ["booking_id"], "updated_at")  # rerun of everything
    assert rows(read_current(spark, target)) == whole
    assert len(whole) == feed.select("booking_id").distinct().count()


def test_ties_collapse_to_one_row(spark):
    # made-up versions: two copies of the latest version and an older one
    df = spark.createDataFrame(
        [(1, "a", 2), (1, "b", 3), (1, "b", 3), (2, "c", 1)], "k long, v string, t int"
    )
    assert rows(latest_versions(df, ["k"], "t")) == [(1, "b", 3), (2, "c", 1)]
