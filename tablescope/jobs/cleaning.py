"""Cleaning jobs that write their result as a table in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import quality
from tablescope.operators.versions import upsert_latest
from tablescope.session import new_work_dir
from tablescope.sources.tables import read_table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table, which also cuts lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def deduplicated_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions table without exact repeated rows, written as a table."""
    df = quality.drop_duplicates(read_table(spark, tables_dir, "shop_sessions"))
    return write_table(df, new_work_dir(spark, "sessions_deduplicated"))


def imputed_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers with numeric gaps filled by the exact median and text gaps by the mode, written as a table."""
    df = quality.impute_missing(read_table(spark, tables_dir, "passengers"))
    return write_table(df, new_work_dir(spark, "passengers_imputed"))


def current_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bookings change feed merged into one current row per booking.

    The feed is upserted into a target table keyed by booking_id; running the same
    merge again leaves the target unchanged."""
    feed = read_table(spark, tables_dir, "bookings")
    return upsert_latest(spark, feed, new_work_dir(spark, "bookings_current"), ["booking_id"], "updated_at")


CURRENT_BOOKINGS_SQL = """
SELECT DISTINCT b.* FROM bookings b
JOIN (SELECT booking_id, max(updated_at) AS updated_at FROM bookings GROUP BY booking_id) m USING (booking_id, updated_at)
"""

DEDUPLICATED_SESSIONS_SQL = "SELECT DISTINCT * FROM shop_sessions"
