"""Reading the analysed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, ``<tables_dir>/<name>.parquet``. Parquet keeps column pruning and
    filter pushdown available to every operator downstream."""
    return spark.read.parquet(table_path(tables_dir, name))


# The four business tables that the service analyses, in report order.
ANALYSED_TABLES = ("bookings", "passengers", "subscriptions", "shop_sessions")
