"""Upload intake as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.sources import uploads as U
from tablescope.streaming.batches import batch_sink, read_partials, read_stream, start

DECISION_SCHEMA = "file_id bigint, status string, reason string, encoding string, n_rows bigint, n_columns int"


def start_intake_stream(
    spark: SparkSession, files_dir: str, files_schema, lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Decide each arriving file once. A file's lines are present when the file arrives,
    so each batch joins its files with the line table; decisions, accepted cells and
    quarantined files are written per batch."""

    def reduce(batch: DataFrame, batch_id: int):
        files = batch.select("file_id", "file_name", "uploaded_at", "uploader")
        batch_lines = lines.join(files.select("file_id"), "file_id", "left_semi")
        # the batch's parsed lines are written once and shared by the three outputs
        parsed_dir = f"{table_dir}/parsed_lines/batch_id={batch_id}"
        U.parsed_lines(files, batch_lines).write.mode("overwrite").parquet(parsed_dir)
        parsed = spark.read.parquet(parsed_dir)
        decisions = U.intake(files, batch_lines, parsed)
        return {
            "decisions": decisions,
            "cells": U.parsed_cells(files, batch_lines, decisions, parsed),
            "quarantine": decisions.where(F.col("status") == "rejected").join(files, "file_id"),
        }

    stream = read_stream(spark, files_dir, files_schema, files_per_batch)
    return start(stream, batch_sink(table_dir, reduce), checkpoint_dir, "upload_intake", available_now)


def intake_table(spark: SparkSession, table_dir: str) -> DataFrame:
    p = read_partials(spark, f"{table_dir}/decisions", DECISION_SCHEMA)
    return p.select("file_id", "status", "reason", "encoding", "n_rows", "n_columns")
