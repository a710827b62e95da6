"""Column profiling: catalog, roles, datetime detection, statistics, modes, top values, samples.

Per-column distinct counts, modes and top values all come from one long-form
aggregation: every cell becomes a ``(column ordinal, value as text)`` row and
``groupBy(ordinal, value).count()`` runs once with map-side combine. That one
shuffle serves every string and numeric column at once, where a wide
``count_distinct`` per column would expand each row once per column anyway
and a ``mode`` aggregate would hold every distinct value of a column in a
single buffer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    as_text,
    col,
    is_integral,
    is_numeric,
    is_numeric_storage,
    is_string,
    is_temporal,
    numeric_value,
)
from tablescope.functions.datetimes import parses_as_datetime
from tablescope.functions.names import is_datetime_name, is_id_like
from tablescope.functions.numbers import round_half_up
from tablescope.functions.quantiles import exact_quantiles


def _columns_frame(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """A small literal frame of (ordinal, column_name, data_type) for the chosen columns."""
    spark = df.sparkSession
    rows = [(i, n, df.schema[n].dataType.simpleString()) for i, n in enumerate(df.columns, start=1) if n in set(names)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def _ordinals(df: DataFrame, names: Sequence[str]) -> list[tuple[int, str, T.DataType]]:
    wanted = set(names)
    return [(i, f.name, f.dataType) for i, f in enumerate(df.schema.fields, start=1) if f.name in wanted]


def long_text(df: DataFrame, names: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Cells of the chosen columns as rows (ordinal, value as text, extra...); missing cells are null."""
    cells = [F.struct(F.lit(i).alias("ordinal"), as_text(n, dt).alias("value")) for i, n, dt in _ordinals(df, names)]
    return df.select(*extra, F.inline(F.array(*cells)))


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(ordinal, value, count) for every distinct text value of every chosen column; null values included."""
    return long_text(df, names).groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("count"))


def value_summary(df: DataFrame, names: Sequence[str], parse_ordinals: Sequence[int] = ()) -> DataFrame:
    """Per column: n_rows, n_missing (null or NaN), n_distinct (exact text), mode
    (most frequent value, ties to the smallest in binary order) and n_parsed,
    the number of cells that parse as ISO datetimes, for ``parse_ordinals``."""
    counts = value_counts(df, names)
    value = F.col("value")
    parsed = F.col("ordinal").isin(list(parse_ordinals)) & parses_as_datetime(value) if parse_ordinals else F.lit(False)
    summary = counts.groupBy("ordinal").agg(
        F.sum("count").alias("n_rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("count"))), F.lit(0)).alias("n_missing"),
        F.count(value).alias("n_distinct"),
        F.min(F.when(value.isNotNull(), F.struct((-F.col("count")).alias("neg"), value.alias("v")))).alias("_mode"),
        F.coalesce(F.sum(F.when(parsed, F.col("count"))), F.lit(0)).alias("n_parsed"),
    )
    cols = _columns_frame(df, names)
    return cols.join(summary, "ordinal", "left").select(
        "ordinal",
        "column_name",
        "data_type",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("_mode.v").alias("mode"),
        F.coalesce("n_parsed", F.lit(0)).cast("bigint").alias("n_parsed"),
    )


def top_values(df: DataFrame, names: Sequence[str] | None = None, k: int = 8) -> DataFrame:
    """Up to k most frequent non-null values per column, count descending then value ascending.

    The rank filter lets Spark cut each column to k rows per partition before the
    shuffle, so a column with billions of distinct values never meets in one task.
    """
    names = [f.name for f in df.schema.fields if is_string(f.dataType)] if names is None else list(names)
    counts = value_counts(df, names).where(F.col("value").isNotNull())
    w = Window.partitionBy("ordinal").orderBy(F.col("count").desc(), F.col("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(_columns_frame(df, names)), "ordinal").select(
        "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint")
    )


def bounded_cardinalities(df: DataFrame, names: Sequence[str] | None = None, most: int = 64, extra: Sequence[Column] = ()) -> tuple[dict[str, int], dict]:
    """Distinct non-missing values of every column, counted up to ``most``: a column that has
    more gives ``most + 1``. Also returns the values of the aggregates ``extra`` by name.

    Each task keeps a set of some hundred value hashes per column, and only these sets
    are merged, so IDs and long texts cost no shuffle."""
    names = df.columns if names is None else list(names)
    if not names and not extra:
        return {}, {}
    # the sign keeps empty texts, which the sketch would skip
    sets = [F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), as_text(n, df.schema[n].dataType)), most.bit_length())).alias(f"__n{i}") for i, n in enumerate(names)]
    row = df.agg(*sets, *extra).first().asDict()
    return {n: min(row.pop(f"__n{i}"), most + 1) for i, n in enumerate(names)}, row


def halves(x: Column) -> list[Column]:
    """A long integer x = 2^32 h + l as [h, l]; sums over h, l and their products are exact."""
    return [F.shiftright(x, 32).alias("h"), (x.bitwiseAND(F.lit(0xFFFFFFFF)) - F.lit(1 << 31)).alias("l")]


def half_sums() -> list[Column]:
    """Aggregates over the columns h and l of ``halves`` that ``exact_moments`` takes."""
    h, l = F.col("h"), F.col("l")
    return [F.sum(c.cast("decimal(38,0)")).alias(name) for name, c in zip(HALF_SUMS, (h, l, h * h, h * l, l * l))]


HALF_SUMS = ("_h", "_l", "_hh", "_hl", "_ll")


@F.udf(T.StructType([T.StructField("mean", T.DoubleType()), T.StructField("stddev", T.DoubleType())]))
def exact_moments(n, h, l, hh, hl, ll):
    """Mean and sample deviation of ``n`` integers from their ``half_sums``; one call a column."""
    if not n or h is None:
        return None
    n, h, l, hh, hl, ll = map(int, (n, h, l, hh, hl, ll))
    # of the integers less 2^31, which ``halves`` takes off
    total, squares = (h << 32) + l, (hh << 64) + (hl << 33) + ll
    deviation = math.sqrt(Fraction(n * squares - total * total, n * (n - 1))) if n > 1 else None
    return float(Fraction(total, n) + (1 << 31)), deviation


def numeric_summary(df: DataFrame, names: Sequence[str] | None = None, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: n_rows, n_missing, mean, median, min, max, stddev (sample), unrounded.

    The median is exact by default (two-pass bracket, see ``exact_quantiles``);
    ``exact=False`` uses one ``percentile_approx`` pass with rank error n/accuracy.
    """
    names = [f.name for f in df.schema.fields if is_numeric(f.dataType)] if names is None else list(names)
    # integers are cut into halves whose sums and products add up exactly, so the deviation
    # of long ones keeps its last digits
    integral = [i for i, _, dt in _ordinals(df, names) if is_integral(dt)]
    cells = []
    for i, n, dt in _ordinals(df, names):
        x = col(n).cast("long") if i in integral else F.lit(None).cast("long")
        cells.append(F.struct(F.lit(i).alias("ordinal"), numeric_value(n, dt).alias("v"), *halves(x)))
    long = df.select(F.inline(F.array(*cells)))
    v = F.col("v")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("_spread"),
        *(half_sums() if integral else []),
    ]
    if exact:
        stats = exact_quantiles(long, ["ordinal"], "v", [0.5], ["median"], extra_aggs=aggs, few_groups=True)
    else:
        stats = long.groupBy("ordinal").agg(F.count(v).alias("n"), *aggs, F.percentile_approx(v, 0.5, accuracy).alias("median"))
    exactly = exact_moments("n", *HALF_SUMS)["stddev"] if integral else F.lit(None).cast("double")
    stats = stats.withColumn("stddev", F.when(F.col("ordinal").isin(integral), exactly).otherwise(F.col("_spread")))
    cols = _columns_frame(df, names)
    return cols.join(stats, "ordinal", "left").select(
        "ordinal",
        "column_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n", F.lit(0))).cast("bigint").alias("n_missing"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_values"),
        "mean",
        "median",
        "min",
        "max",
        "stddev",
    )


def numeric_profile(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Missing count, mean, exact median, min, max and sample stddev per numeric column,
    2 dp half up; all five 0 when the column has no values, stddev null with one."""
    s = numeric_summary(df, names)
    none = F.col("n_values") == 0

    def r(c):
        return F.when(none, F.lit(0.0)).otherwise(round_half_up(F.col(c), 2)).alias(c)

    return s.select("column_name", "n_missing", r("mean"), r("median"), r("min"), r("max"), r("stddev"))


def categorical_profile(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Missing count, exact distinct count and mode ('N/A' when no value) per string column."""
    names = [f.name for f in df.schema.fields if is_string(f.dataType)] if names is None else list(names)
    s = value_summary(df, names)
    return s.select("column_name", "n_missing", "n_distinct", F.coalesce("mode", F.lit("N/A")).alias("mode"))


def profile(df: DataFrame) -> DataFrame:
    """Column profiles: numeric statistics for integer and floating columns, distinct
    count and mode for the others; date and timestamp columns are left out."""
    fs = [f for f in df.schema.fields if not is_temporal(f.dataType)]
    num = [f.name for f in fs if is_numeric(f.dataType)]
    cat = [f.name for f in fs if not is_numeric(f.dataType)]
    parts = []
    if num:
        n = numeric_profile(df, num)
        parts.append(
            n.select(
                "column_name",
                F.lit("numeric").alias("kind"),
                "n_missing",
                "mean",
                "median",
                "min",
                "max",
                "stddev",
                F.lit(None).cast("bigint").alias("n_distinct"),
                F.lit(None).cast("string").alias("mode"),
            )
        )
    if cat:
        c = categorical_profile(df, cat)
        nulls = [F.lit(None).cast("double").alias(x) for x in ("mean", "median", "min", "max", "stddev")]
        parts.append(c.select("column_name", F.lit("categorical").alias("kind"), "n_missing", *nulls, "n_distinct", "mode"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_catalog(df: DataFrame) -> DataFrame:
    """Per column: ordinal, Spark type name, numeric and datetime flags (by type),
    exact distinct count and missing count (null or NaN), and the table's row count."""
    s = value_summary(df, df.columns)
    numeric = [f.name for f in df.schema.fields if is_numeric_storage(f.dataType)]
    temporal = [f.name for f in df.schema.fields if is_temporal(f.dataType)]
    return s.select(
        F.col("ordinal").cast("int"),
        "column_name",
        "data_type",
        F.col("column_name").isin(numeric).alias("is_numeric"),
        F.col("column_name").isin(temporal).alias("is_datetime"),
        "n_distinct",
        "n_missing",
        "n_rows",
    )


def _datetime_candidates(df: DataFrame) -> list[tuple[int, T.StructField]]:
    return [
        (i, f)
        for i, f in enumerate(df.schema.fields, start=1)
        if is_temporal(f.dataType) or is_datetime_name(f.name)
    ]


def detect_datetime(df: DataFrame) -> DataFrame:
    """For each temporal or time-named column: non-null values, values that parse as
    ISO dates or date-times, and whether the column really holds datetimes."""
    cands = _datetime_candidates(df)
    names = [f.name for _, f in cands]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, n_values bigint, n_parsed bigint, is_datetime boolean")
    parse_ords = [i for i, f in cands if is_string(f.dataType)]
    s = value_summary(df, names, parse_ords)
    temporal = [f.name for _, f in cands if is_temporal(f.dataType)]
    strings = [f.name for _, f in cands if is_string(f.dataType)]
    n_values = F.col("n_rows") - F.col("n_missing")
    n_parsed = F.when(F.col("column_name").isin(temporal), n_values).otherwise(F.col("n_parsed"))
    is_dt = F.col("column_name").isin(temporal) | (F.col("column_name").isin(strings) & (n_values > 0) & (n_parsed == n_values))
    return s.select("column_name", n_values.alias("n_values"), n_parsed.cast("bigint").alias("n_parsed"), is_dt.alias("is_datetime"))


def column_roles(df: DataFrame, low_cardinality: int = 6) -> DataFrame:
    """Charting role per column: 'datetime' (temporal type, or a time-named string column
    whose values all parse), 'categorical (low cardinality numeric)' (numeric with at most
    ``low_cardinality`` distinct values), 'numerical', else 'categorical'; plus binary,
    ID-like and time-name flags."""
    fs = list(enumerate(df.schema.fields, start=1))
    parse_ords = [i for i, f in fs if is_string(f.dataType) and is_datetime_name(f.name)]
    s = value_summary(df, df.columns, parse_ords)
    temporal = [f.name for _, f in fs if is_temporal(f.dataType)]
    numeric = [f.name for _, f in fs if is_numeric_storage(f.dataType)]
    dt_named = [f.name for _, f in fs if is_datetime_name(f.name)]
    id_like = [f.name for _, f in fs if is_id_like(f.name)]
    parse_names = [f.name for i, f in fs if i in parse_ords]
    name = F.col("column_name")
    n_values = F.col("n_rows") - F.col("n_missing")
    all_parse = name.isin(parse_names) & (n_values > 0) & (F.col("n_parsed") == n_values)
    role = (
        F.when(name.isin(temporal) | all_parse, "datetime")
        .when(name.isin(numeric) & (F.col("n_distinct") <= low_cardinality), "categorical (low cardinality numeric)")
        .when(name.isin(numeric), "numerical")
        .otherwise("categorical")
    )
    return s.select(
        "ordinal",
        "column_name",
        "n_distinct",
        role.alias("role"),
        (F.col("n_distinct") == 2).alias("is_binary"),
        name.isin(id_like).alias("is_id_like"),
        name.isin(dt_named).alias("datetime_name"),
    )


def column_samples(df: DataFrame, order_by: str, k_first: int = 5, k_distinct: int = 3) -> DataFrame:
    """For every column, the first ``k_first`` non-null values and the first ``k_distinct``
    distinct values (by earliest row) in ``order_by`` order, as text."""
    order_col = col(order_by).alias("_o")
    long = long_text(df, df.columns, [order_col]).where(F.col("value").isNotNull())
    w_first = Window.partitionBy("ordinal").orderBy("_o", "value")
    first = (
        long.withColumn("position", F.row_number().over(w_first))
        .where(F.col("position") <= k_first)
        .select("ordinal", F.lit("first").alias("kind"), "position", "value")
    )
    earliest = long.groupBy("ordinal", "value").agg(F.min("_o").alias("_o"))
    w_dist = Window.partitionBy("ordinal").orderBy("_o", "value")
    distinct = (
        earliest.withColumn("position", F.row_number().over(w_dist))
        .where(F.col("position") <= k_distinct)
        .select("ordinal", F.lit("distinct").alias("kind"), "position", "value")
    )
    names = F.broadcast(_columns_frame(df, df.columns))
    return first.unionByName(distinct).join(names, "ordinal").select(
        "column_name", "kind", F.col("position").cast("int"), "value"
    )


def approx_numeric_profile(df: DataFrame, names: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """One-pass profile for very large inputs: exact missing count, min, max and mean;
    a median whose rank is within n/accuracy of the exact one."""
    s = numeric_summary(df, names, exact=False, accuracy=accuracy)
    return s.select("column_name", "n_missing", "mean", F.col("median").alias("median_approx"), "min", "max")


def approx_column_catalog(df: DataFrame, lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Exact missing counts and HLL sketch distinct counts per column in one pass
    (relative standard error about 1.04 / 2^(lg_k/2), 0.8% at the default).

    Columns whose estimate is under ``exact_below`` are then counted exactly in a
    second, cheap pass (few distinct values shuffle almost nothing), so small
    counts are exact rather than estimated."""
    fs = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fs):
        v = as_text(f.name, f.dataType)
        aggs.append(F.count_if(v.isNull()).alias(f"m{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing"), F.col(f"d{i}").alias("est"))
        for i, f in enumerate(fs)
    ]
    est = wide.select("n_rows", F.inline(F.array(*cells))).cache()
    small = [r["column_name"] for r in est.where(F.col("est") < exact_below).select("column_name").collect()]
    out = est
    if small:
        exact = value_summary(df, small).select("column_name", F.col("n_distinct").alias("exact"))
        out = est.join(F.broadcast(exact), "column_name", "left")
    else:
        out = est.withColumn("exact", F.lit(None).cast("bigint"))
    return out.select(
        "column_name",
        F.col("n_missing").cast("bigint"),
        F.coalesce("exact", "est").cast("bigint").alias("n_distinct_approx"),
        F.col("n_rows").cast("bigint"),
    )
