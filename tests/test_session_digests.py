"""Digests of session rows are compared as bytes and kept as text."""

from pyspark.sql import functions as F

from tablescope.streaming.sessions import distinct_digests, row_keys


def test_digests_are_shuffled_as_bytes_and_kept_as_text(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "b")], "id long, name string")
    keys = row_keys(df)
    wanted = {r[0] for r in df.select(F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)).collect()}
    assert sorted(r.row_key for r in keys.collect()) == sorted(wanted) and len(wanted) == 3
    digests = distinct_digests(keys.unionByName(keys))
    assert digests.schema["row_key"].dataType.simpleString() == "binary"
    assert {r.row_key.hex() for r in digests.collect()} == wanted and digests.count() == 3
