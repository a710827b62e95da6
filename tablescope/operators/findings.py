"""Statistical findings: the key measure, strong correlations, segment extremes,
skewed binary columns, and rule-based insights built from them.

Column choices (KPI, candidate segments, binary columns) depend on small
per-column statistics, which are computed once and brought to the driver
(one row per column); the findings themselves stay lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col, dtype_of, is_numeric, is_string, numeric_columns, numeric_value
from tablescope.functions.names import KPI_WORDS, has_word, is_id_like
from tablescope.functions.numbers import round_half_up
from tablescope.operators.charts import correlation, pairwise_correlations
from tablescope.operators.profile import bounded_cardinalities, value_counts


def kpi_column(df: DataFrame, words: Sequence[str] = KPI_WORDS) -> str | None:
    """The first numeric column named like a measure, else the first numeric column."""
    nums = numeric_columns(df)
    for c in nums:
        if has_word(c, words):
            return c
    return nums[0] if nums else None


def kpi_summary(df: DataFrame) -> DataFrame:
    """One row: the KPI column and the mean of its non-missing values (2 dp)."""
    k = kpi_column(df)
    if k is None:
        return df.sparkSession.createDataFrame([(None, None)], "kpi_column string, kpi_mean double")
    return df.agg(F.lit(k).alias("kpi_column"), round_half_up(F.avg(numeric_value(k, dtype_of(df, k))), 2).alias("kpi_mean"))


def top_correlations(df: DataFrame, k: int = 3, threshold: float = 0.2) -> DataFrame:
    """Up to k strongest correlations between non-ID numeric columns, above ``threshold``
    in absolute value. Rows null in any numeric column are dropped first (listwise),
    ID-like columns included in that test; every row is used, no sampling."""
    nums = numeric_columns(df)
    cond = F.lit(True)
    for c in nums:
        cond = cond & numeric_value(c, dtype_of(df, c)).isNotNull()
    complete = df.where(cond)
    kept = sorted([c for c in nums if not is_id_like(c)])
    if len(kept) < 2:
        return df.sparkSession.createDataFrame([], "rank int, var1 string, var2 string, r double, direction string")
    p = pairwise_correlations(complete, kept, include_diagonal=False, all_orders=False).where(F.col("r").isNotNull())
    top = p.orderBy(F.abs("r").desc(), "x", "y").limit(k).where(F.abs("r") > threshold)
    return top.select(
        F.row_number().over(Window.orderBy(F.abs("r").desc(), "x", "y")).cast("int").alias("rank"),
        F.col("x").alias("var1"),
        F.col("y").alias("var2"),
        "r",
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"),
    )


def notable_correlations(df: DataFrame, threshold: float = 0.5, strong: float = 0.7, k: int = 6) -> DataFrame:
    """Up to k numeric column pairs with |r| >= threshold (pairwise deletion), graded
    'Strong' from ``strong`` else 'Moderate', with direction."""
    nums = numeric_columns(df)
    p = pairwise_correlations(df, nums, include_diagonal=False, all_orders=False).where(F.col("r").isNotNull() & (F.abs("r") >= threshold))
    order = [F.abs("r").desc(), F.col("ix"), F.col("iy")]
    top = p.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("x").alias("col_a"),
        F.col("y").alias("col_b"),
        "r",
        F.when(F.abs("r") >= strong, "Strong").otherwise("Moderate").alias("strength"),
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"),
    )


def column_cardinalities(df: DataFrame) -> dict[str, int]:
    """Distinct non-missing values of every column, exact up to 64, in one pass."""
    return bounded_cardinalities(df)[0]


def segment_columns(df: DataFrame, cards: dict[str, int], lo: int = 2, hi: int = 15, k: int = 2) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType) and lo <= cards.get(f.name, 0) <= hi][:k]


def binary_columns(df: DataFrame, cards: dict[str, int], k: int = 2) -> list[str]:
    return [c for c in df.columns if cards.get(c, 0) == 2][:k]


def segment_extremes(df: DataFrame, cards: dict[str, int] | None = None, kpi: str | None = None, min_share: float = 0.05) -> DataFrame:
    """For the first 2 string columns with 2-15 distinct values: the groups with the
    highest and lowest mean KPI among groups holding at least ``min_share`` of all
    rows, when at least 2 such groups exist (ties to the smaller group value)."""
    cards = column_cardinalities(df) if cards is None else cards
    kpi = kpi_column(df) if kpi is None else kpi
    cands = segment_columns(df, cards)
    schema = "column_name string, extreme string, group_value string, mean_kpi double, group_rows bigint"
    if not cands or kpi is None:
        return df.sparkSession.createDataFrame([], schema)
    kv = numeric_value(kpi, dtype_of(df, kpi))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("group_value")) for c in cands])
    long = df.select(kv.alias("_k"), F.inline(cells))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    groups = long.where(F.col("group_value").isNotNull()).groupBy("column_name", "group_value").agg(
        F.count(F.lit(1)).alias("group_rows"), F.avg("_k").alias("mean_kpi")
    )
    kept = groups.crossJoin(F.broadcast(total)).where(F.col("group_rows") >= F.lit(min_share) * F.col("_total"))
    w = Window.partitionBy("column_name")
    kept = kept.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
    hi_w = Window.partitionBy("column_name").orderBy(F.col("mean_kpi").desc_nulls_last(), "group_value")
    lo_w = Window.partitionBy("column_name").orderBy(F.col("mean_kpi").asc_nulls_last(), "group_value")
    hi = kept.withColumn("_r", F.row_number().over(hi_w)).where("_r = 1").withColumn("extreme", F.lit("highest"))
    lo = kept.withColumn("_r", F.row_number().over(lo_w)).where("_r = 1").withColumn("extreme", F.lit("lowest"))
    return hi.unionByName(lo).select("column_name", "extreme", "group_value", "mean_kpi", F.col("group_rows").cast("bigint"))


def binary_skew(df: DataFrame, cards: dict[str, int] | None = None) -> DataFrame:
    """For the first 2 columns with exactly 2 distinct values: the majority value as
    text (ties to the smaller value) and its share of non-missing rows in percent (1 dp)."""
    cards = column_cardinalities(df) if cards is None else cards
    cands = binary_columns(df, cards)
    if not cands:
        return df.sparkSession.createDataFrame([], "column_name string, majority_value string, share_pct double")
    counts = value_counts(df, cands).where(F.col("value").isNotNull())
    names = {i: f for i, f in enumerate(df.schema.fields, start=1) if f.name in cands}
    numeric_ords = [i for i, f in names.items() if is_numeric(f.dataType)]
    num_key = F.when(F.col("ordinal").isin(numeric_ords), F.col("value").cast("double"))
    w = Window.partitionBy("ordinal").orderBy(F.col("count").desc(), num_key.asc(), F.col("value"))
    tot = F.sum("count").over(Window.partitionBy("ordinal"))
    ranked = counts.select("*", F.row_number().over(w).alias("_r"), tot.alias("_t")).where("_r = 1")
    name_map = F.create_map(*[x for i, f in names.items() for x in (F.lit(i), F.lit(f.name))])
    return ranked.select(
        name_map[F.col("ordinal")].alias("column_name"),
        F.col("value").alias("majority_value"),
        round_half_up(F.col("count") * 100.0 / F.col("_t"), 1).alias("share_pct"),
    )


INSIGHT_STYLE = {
    # kind: (metric, impact, action, recommendation impact)
    "correlation": ("Behavioral", "Medium", "Investigate relationship further", "Medium"),
    "group_average": ("Opportunity", "High", "Focus on top-performing groups", "High"),
    "overview": ("Overview", "Medium", "Review data distribution", "Low"),
    "filler": ("Overview", "Low", "Continue regular monitoring", "Low"),
}


def facts(df: DataFrame, cards: dict[str, int] | None = None) -> DataFrame:
    """Every finding as one row (order, kind, details): shape, KPI mean, each strong
    correlation, each segment extreme pair, each binary skew."""
    cards = column_cardinalities(df) if cards is None else cards
    n_cols = len(df.columns)
    shape = df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(1).alias("_o"), F.lit(0).alias("_s"), F.lit("overview").alias("kind"),
        F.format_string("The dataset has %d rows and %d columns.", F.col("n"), F.lit(n_cols)).alias("details"),
    )
    parts = [shape]
    k = kpi_column(df)
    if k is not None:
        parts.append(
            kpi_summary(df).select(
                F.lit(2).alias("_o"), F.lit(0).alias("_s"), F.lit("overview").alias("kind"),
                F.format_string("The average %s is %.2f.", F.col("kpi_column"), F.col("kpi_mean")).alias("details"),
            )
        )
    corr = top_correlations(df)
    parts.append(
        corr.select(
            F.lit(3).alias("_o"), F.col("rank").alias("_s"), F.lit("correlation").alias("kind"),
            F.format_string("%s and %s show a %s correlation (r = %.2f).", "var1", "var2", "direction", "r").alias("details"),
        )
    )
    seg = segment_extremes(df, cards, k)
    pairs = seg.groupBy("column_name").agg(
        F.max(F.when(F.col("extreme") == "highest", F.col("group_value"))).alias("hi_g"),
        F.max(F.when(F.col("extreme") == "highest", F.col("mean_kpi"))).alias("hi_v"),
        F.max(F.when(F.col("extreme") == "lowest", F.col("group_value"))).alias("lo_g"),
        F.max(F.when(F.col("extreme") == "lowest", F.col("mean_kpi"))).alias("lo_v"),
    )
    seg_order = {c: i for i, c in enumerate(df.columns)}
    order_map = F.create_map(*[x for c, i in seg_order.items() for x in (F.lit(c), F.lit(i))])
    parts.append(
        pairs.select(
            F.lit(4).alias("_o"), order_map[F.col("column_name")].alias("_s"), F.lit("group_average").alias("kind"),
            F.format_string(
                "By %s, %s has the highest average %s (%.2f) and %s the lowest (%.2f).",
                "column_name", "hi_g", F.lit(k or ""), "hi_v", "lo_g", "lo_v",
            ).alias("details"),
        )
    )
    skew = binary_skew(df, cards)
    parts.append(
        skew.select(
            F.lit(5).alias("_o"), order_map[F.col("column_name")].alias("_s"), F.lit("overview").alias("kind"),
            F.format_string("%s is mostly %s (%.1f%% of rows).", "column_name", "majority_value", "share_pct").alias("details"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insights(df: DataFrame, k: int = 3, cards: dict[str, int] | None = None) -> DataFrame:
    """The first k facts as insights with a recommendation each, padded with fillers."""
    spark = df.sparkSession
    f = facts(df, cards).orderBy("_o", "_s").limit(k)
    ranked = f.select(F.row_number().over(Window.orderBy("_o", "_s")).cast("int").alias("rank"), "kind", "details")
    slots = spark.range(1, k + 1).select(F.col("id").cast("int").alias("rank"))
    full = slots.join(ranked, "rank", "left").select(
        "rank",
        F.coalesce("kind", F.lit("filler")).alias("kind"),
        F.coalesce("details", F.lit("No further pattern stood out; keep monitoring the data.")).alias("details"),
    )

    def style(i: int):
        m = F.create_map(*[x for kind, s in INSIGHT_STYLE.items() for x in (F.lit(kind), F.lit(s[i]))])
        return m[F.col("kind")]

    return full.select(
        "rank",
        F.when(F.col("kind") == "filler", F.lit("General Insight")).otherwise(F.format_string("Key Finding %d", F.col("rank"))).alias("title"),
        "kind",
        "details",
        style(0).alias("metric"),
        style(1).alias("impact"),
        style(2).alias("action"),
        style(3).alias("rec_impact"),
    )


__all__ = [
    "kpi_column",
    "kpi_summary",
    "top_correlations",
    "notable_correlations",
    "segment_extremes",
    "binary_skew",
    "facts",
    "insights",
    "column_cardinalities",
    "correlation",
]
