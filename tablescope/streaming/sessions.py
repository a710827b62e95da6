"""Session stream jobs: daily device rollup and running quality record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.functions.columns import missing
from tablescope.functions.datetimes import utc_day
from tablescope.functions.numbers import round_half_up
from tablescope.operators.quality import score_columns
from tablescope.streaming.batches import batch_sink, read_partials, read_stream, start

SESSION_PARTIAL_SCHEMA = "session_id bigint, ingested_at timestamp, event_time timestamp, device_type string, converted int, price double, quantity int"


def first_deliveries(sessions: DataFrame, key: str = "session_id", arrival: str = "ingested_at") -> DataFrame:
    """Each session as it arrived first, in whatever order and batches it was read."""
    rest = F.struct(*[c for c in sessions.columns if c != key])
    return sessions.groupBy(key).agg(F.min_by(rest, F.struct(arrival, F.xxhash64(rest))).alias("first")).select(key, "first.*")


def daily_device_partials(sessions: DataFrame) -> DataFrame:
    """Per (day of event_time, device_type) of a batch of first deliveries: sessions,
    conversions and converted revenue (exact decimal sums, so partials add up alike in any order)."""
    converted = F.col("converted") == 1
    has_price = F.col("price").isNotNull() & ~F.isnan("price")
    revenue = F.when(converted & has_price, F.col("price").cast("decimal(24,6)") * F.col("quantity").cast("decimal(12,0)"))
    return sessions.groupBy(utc_day(F.col("event_time")).alias("day"), "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(converted).alias("conversions"),
        F.sum(revenue).cast("decimal(38,6)").alias("revenue"),
    )


def start_daily_device_stream(
    spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Keeps the columns that the daily rollup needs, one row per session and batch. No
    watermark: a session is counted once however late or often it is delivered."""
    columns = [c.split()[0] for c in SESSION_PARTIAL_SCHEMA.split(", ")]
    sink = batch_sink(table_dir, lambda batch, _id: first_deliveries(batch.select(*columns)))
    return start(read_stream(spark, source_dir, schema, files_per_batch), sink, checkpoint_dir, "sessions_daily_device", available_now)


def daily_device_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily rollup over the first deliveries of all batches; null device kept."""
    g = daily_device_partials(first_deliveries(read_partials(spark, table_dir, SESSION_PARTIAL_SCHEMA).drop("batch_id")))
    return g.select(
        "day", "device_type", F.col("sessions").cast("bigint"), F.col("conversions").cast("bigint"),
        F.coalesce(F.round(F.col("revenue"), 2).cast("double"), F.lit(0.0)).alias("revenue"),
    )


ROW_PARTIAL_SCHEMA = "n_rows bigint, missing_cells bigint"
DISTINCT_PARTIAL_SCHEMA = "row_key string"


def row_keys(batch: DataFrame) -> DataFrame:
    """A digest of every distinct row over all its columns."""
    digest = F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)
    return distinct_digests(batch.select(digest.alias("row_key"))).select(F.lower(F.hex("row_key")).alias("row_key"))


def distinct_digests(keys: DataFrame) -> DataFrame:
    """The distinct values of the hex text ``row_key`` as bytes, half of what the text would shuffle."""
    return keys.select(F.unhex("row_key").alias("row_key")).distinct()


def row_partials(batch: DataFrame) -> DataFrame:
    miss = sum((F.when(missing(f.name, f.dataType), 1).otherwise(0) for f in batch.schema.fields), F.lit(0))
    return batch.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(miss), F.lit(0)).cast("bigint").alias("missing_cells"))


def start_quality_streams(
    spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1
) -> list[StreamingQuery]:
    """Two queries over the same stream: row and missing-cell counts of every row, and the
    digests of distinct rows, which are counted on reading, so a copy is a duplicate
    whichever batch brings it and however late."""
    raw = read_stream(spark, source_dir, schema, files_per_batch)
    rows = start(raw, batch_sink(f"{table_dir}/rows", lambda b, _i: row_partials(b)), f"{checkpoint_dir}/rows", "quality_rows", available_now)
    dist = start(
        read_stream(spark, source_dir, schema, files_per_batch),
        batch_sink(f"{table_dir}/distinct", lambda b, _i: row_keys(b)),
        f"{checkpoint_dir}/distinct",
        "quality_distinct",
        available_now,
    )
    return [rows, dist]


def quality_table(spark: SparkSession, table_dir: str, n_columns: int) -> DataFrame:
    """The running quality record: rows, missing cells, duplicate rows and score."""
    r = read_partials(spark, f"{table_dir}/rows", ROW_PARTIAL_SCHEMA).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"), F.coalesce(F.sum("missing_cells"), F.lit(0)).cast("bigint").alias("missing_cells")
    )
    d = distinct_digests(read_partials(spark, f"{table_dir}/distinct", DISTINCT_PARTIAL_SCHEMA)).agg(F.count(F.lit(1)).alias("n_distinct"))
    j = r.crossJoin(d)  # two one-row results
    dups = (F.col("n_rows") - F.col("n_distinct")).cast("bigint")
    out = j.select("n_rows", "missing_cells", dups.alias("duplicate_rows"))
    scored = out.select("*", *score_columns(F.col("n_rows"), F.lit(n_columns), F.col("missing_cells"), F.col("duplicate_rows")))
    return scored.select("n_rows", "missing_cells", "duplicate_rows", round_half_up(F.col("quality_score"), 2).alias("quality_score"))
