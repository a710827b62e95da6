"""Reading a source folder as a stream and writing per-batch partial tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``."""
    r = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(source_dir)


def batch_sink(table_dir: str, reduce: Callable[[DataFrame, int], DataFrame | dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing ``reduce(batch, batch_id)`` to
    ``<table_dir>/batch_id=<id>`` (or, for a dict, each part to ``<table_dir>/<name>/batch_id=<id>``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = reduce(batch, batch_id)
        parts = out if isinstance(out, dict) else {"": out}
        for name, df in parts.items():
            base = f"{table_dir}/{name}" if name else table_dir
            df.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    return write


def start(stream: DataFrame, sink, checkpoint_dir: str, name: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``available_now`` processes what has arrived and stops."""
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_partials(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All committed batch partials of a table, or an empty frame before the first batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and any(st.getPath().getName().startswith("batch_id=") for st in fs.listStatus(path)):
        return spark.read.parquet(table_dir)
    return spark.createDataFrame([], schema + ", batch_id int")
