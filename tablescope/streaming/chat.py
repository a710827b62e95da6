"""Chat log stream: daily question counts per intent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.functions.datetimes import utc_day
from tablescope.operators.text import tag_questions
from tablescope.streaming.batches import batch_sink, read_partials, read_stream, start

PARTIAL_SCHEMA = "day date, intent string, messages bigint, confidence_sum double"


def intent_partials(batch: DataFrame) -> DataFrame:
    tagged = tag_questions(batch, "question", ["asked_at"])
    return tagged.groupBy(utc_day(F.col("asked_at")).alias("day"), "intent").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("confidence").alias("confidence_sum")
    )


def start_intent_stream(
    spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Tag each arriving question and add it to its day's count per intent."""
    sink = batch_sink(table_dir, lambda batch, _id: intent_partials(batch))
    return start(read_stream(spark, source_dir, schema, files_per_batch), sink, checkpoint_dir, "chat_intents_daily", available_now)


def intent_table(spark: SparkSession, table_dir: str) -> DataFrame:
    p = read_partials(spark, table_dir, PARTIAL_SCHEMA)
    g = p.groupBy("day", "intent").agg(F.sum("messages").alias("messages"), F.sum("confidence_sum").alias("s"))
    return g.select("day", "intent", F.col("messages").cast("bigint"), F.round(F.col("s") / F.col("messages"), 4).alias("mean_confidence"))
