"""The rows that models pass over many times hold nothing else and lie in few partitions."""

from pyspark.sql import functions as F

from tablescope.operators import classify


def test_training_rows_are_lean(spark):
    df = spark.range(400, numPartitions=2).selectExpr("id", "cast(id % 7 as double) as x", "repeat('note', 9) as note", "if(id % 3 = 0, 'no', 'yes') as churn")
    p = classify.prepare(df, "churn", [F.col("id")])
    assert p.train.columns == ["label", "features"]
    assert p.train.count() + p.test.count() == 400
    assert p.train.rdd.getNumPartitions() == 3  # those of the table, and one for the rows at the cut
