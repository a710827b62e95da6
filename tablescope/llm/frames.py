"""Shared steps of the corpus operators: written intermediate tables, text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.session import new_work_dir

WHITESPACE = r"[\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back: the lineage ends
    there, a lost executor repeats only its own tasks, and later joins see real
    sizes and can split skewed keys."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    staged.staged_at = path
    return staged


def discard(staged: DataFrame) -> None:
    """Deletes the files of a table that ``stage`` wrote, once nothing reads it any more."""
    path = staged.staged_at
    spark = staged.sparkSession
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def positions(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with each row's ``position`` (from 0) in its group and the group's ``size``.
    The sort spreads large groups over tasks; only counts by group and task are summed."""
    task = F.shiftright("row", 33).alias("task")
    df = stage(df.orderBy(*group, *order).withColumn("row", F.monotonically_increasing_id()), name).select("*", task)
    runs = df.groupBy(*group, "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    before = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    runs = runs.select(*group, "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return df.join(runs, [*group, "task"]).withColumn("position", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def text_of(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_chunks(texts: pa.Array, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Splits a null-free string array into runs of rows holding about ``limit``
    bytes (one row at least): first row, end row, their UTF-8 bytes, and the
    byte offsets of the rows inside them."""
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
