"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order; each takes the documents its predecessor kept and
the folder of the other tables. ``run`` applies them to ``documents``, writing each
result as Parquet before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import exact_dedup, jaccard_join, packing, quality, repeated_spans
from tablescope.llm.bpe import tokenizer_file
from tablescope.llm.frames import stage
from tablescope.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that similar labelled ones vote for."""
    voters = quality.fit_voters(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(spark, voters)(F.col("text")) >= quality.KEEP_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that earlier ones hold; lengths follow."""
    cut = repeated_spans.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
