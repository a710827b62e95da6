"""Connected components of a link table, by alternating star contractions.

Each half-step hangs every node's neighbours on the smallest of them, first for larger
neighbours, then for smaller ones, until every link leads straight to the smallest
member of its component. All steps are aggregations and joins; nothing but two totals
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.frames import stage


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """``links`` (a > b). With ``both_ways`` each node hands its smallest neighbour to
    its larger ones; otherwise to all its smaller ones and itself."""
    near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both_ways:
        near = near.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    near = stage(near, "links-near")
    least = stage(near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "links-least")
    met = near.join(least, "u")
    if both_ways:
        moved = met.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return stage(moved.where("a <> b").distinct(), "links")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) to (node, component) for every linked node; a component is named
    by its smallest node."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = stage(links, "links"), None
    while (now := _state(links)) != before:
        before = now
        links = _contract(_contract(links, True), False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
