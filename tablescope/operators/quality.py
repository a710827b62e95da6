"""Data quality: size, gaps, duplicates, the quality score, and opt-in cleaning.

A cell is missing when it is null, or NaN in a floating column. Duplicate rows
are rows equal on every column to an earlier row (null equals null, NaN equals
NaN), counted with one aggregation whose map-side combine collapses copies
before the shuffle, so even a row repeated a billion times costs one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    clean_value,
    col,
    is_numeric_storage,
    is_string,
    is_temporal,
    missing,
)
from tablescope.functions.numbers import round_half_up


def storage_kind(dt: T.DataType) -> str:
    """numeric (integer, decimal, floating), categorical (string), datetime, or other."""
    if is_numeric_storage(dt):
        return "numeric"
    if is_string(dt):
        return "categorical"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    return "other"


def _missing_count(f: T.StructField) -> Column:
    return F.count_if(missing(f.name, f.dataType))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: n_rows and m<i> = missing cells of column i, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[_missing_count(f).alias(f"m{i}") for i, f in enumerate(df.schema.fields)],
    )


def dataset_stats(df: DataFrame) -> DataFrame:
    """Rows, columns, total missing cells and column names by storage kind."""
    fs = df.schema.fields
    by_kind = {k: [f.name for f in fs if storage_kind(f.dataType) == k] for k in ("numeric", "categorical", "datetime", "other")}
    total = sum((F.col(f"m{i}") for i in range(len(fs))), F.lit(0).cast("bigint")) if fs else F.lit(0).cast("bigint")

    def names(xs):
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>")

    return missing_counts(df).select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(len(fs)).cast("int").alias("n_columns"),
        total.cast("bigint").alias("missing_cells"),
        names(by_kind["numeric"]).alias("numeric_columns"),
        names(by_kind["categorical"]).alias("categorical_columns"),
        names(by_kind["datetime"]).alias("datetime_columns"),
        names(by_kind["other"]).alias("other_columns"),
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Missing cells per column that has any, with percent of rows (1 dp) and of all cells (2 dp)."""
    fs = df.schema.fields
    n_cols = len(fs)
    wide = missing_counts(df)
    long = wide.select(
        "n_rows",
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing")) for i, f in enumerate(fs)])).alias("c"),
    ).select("n_rows", "c.*")
    return long.where(F.col("n_missing") > 0).select(
        "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        round_half_up(F.col("n_missing") * 100.0 / F.col("n_rows"), 1).alias("pct_of_rows"),
        round_half_up(F.col("n_missing") * 100.0 / (F.col("n_rows") * F.lit(n_cols)), 2).alias("pct_of_cells"),
    )


def comparable(df: DataFrame) -> DataFrame:
    """Map columns turned into key-sorted entry arrays so rows can be grouped and compared."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            out.append(F.array_sort(F.map_entries(col(f.name))).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: duplicate_rows (rows minus distinct rows) and n_distinct_rows."""
    cmp = comparable(df)
    groups = cmp.groupBy(*[col(c) for c in cmp.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        (F.coalesce(F.sum("_c"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
    )


def score_columns(n_rows: Column, n_columns: Column, missing_cells: Column, dups: Column) -> list[Column]:
    """Ratios, score and bands from the four counts.

    The score is ``max(0, round(100 - (70*missing_ratio + 30*duplicate_ratio)*100, 2))``:
    the ratios are scaled by 100 a second time, so 1% missing cells already costs
    70 points. That scale is kept on purpose, because scores published before
    must stay comparable.
    """
    cells = n_rows.cast("double") * n_columns.cast("double")
    m_ratio = F.coalesce(F.try_divide(missing_cells.cast("double"), cells), F.lit(0.0))
    d_ratio = F.coalesce(F.try_divide(dups.cast("double"), n_rows.cast("double")), F.lit(0.0))
    score = F.greatest(F.lit(0.0), round_half_up(F.lit(100.0) - (F.lit(70.0) * m_ratio + F.lit(30.0) * d_ratio) * 100.0, 2))
    return [
        m_ratio.alias("missing_ratio"),
        d_ratio.alias("duplicate_ratio"),
        score.alias("quality_score"),
    ]


def report_band(score: Column) -> Column:
    return F.when(score >= 85, "excellent").when(score >= 60, "moderate").otherwise("poor")


def chat_band(score: Column) -> Column:
    return F.when(score >= 85, "Excellent").when(score >= 65, "Good").otherwise("Needs Attention")


def quality_log(missing_cells: Column, dups: Column) -> Column:
    m_line = F.when(missing_cells > 0, F.format_string("Detected %d missing values across dataset.", missing_cells))
    d_line = F.when(dups > 0, F.format_string("Detected %d duplicate rows.", dups))
    clean = F.when(
        (missing_cells == 0) & (dups == 0), F.lit("Dataset passed quality checks with no missing or duplicate values.")
    )
    return F.array_compact(F.array(m_line, d_line, clean))


def quality_record(df: DataFrame) -> DataFrame:
    """One row: counts, ratios, score, report and chat bands, and the log lines."""
    stats = dataset_stats(df).select("n_rows", "n_columns", "missing_cells")
    dups = duplicate_rows(df).select("duplicate_rows")
    both = stats.crossJoin(dups)  # two one-row results
    n, k, m, d = F.col("n_rows"), F.col("n_columns"), F.col("missing_cells"), F.col("duplicate_rows")
    scored = both.select("n_rows", "n_columns", "missing_cells", "duplicate_rows", *score_columns(n, k, m, d))
    return scored.select(
        "*",
        report_band(F.col("quality_score")).alias("report_band"),
        chat_band(F.col("quality_score")).alias("chat_band"),
        quality_log(m, d).alias("log"),
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """The table with exact repeated rows removed (null equals null, NaN equals NaN)."""
    has_map = any(isinstance(f.dataType, T.MapType) for f in df.schema.fields)
    if not has_map:
        return df.dropDuplicates()
    key = comparable(df).columns
    cmp = comparable(df).withColumn("_row", F.struct(*[col(c) for c in df.columns]))
    return cmp.groupBy(*[col(c) for c in key]).agg(F.first("_row").alias("_row")).select("_row.*")


def fill_values(df: DataFrame, medians_exact: bool = True) -> dict[str, object]:
    """Fill value per column with gaps: exact median for numeric columns, the most
    frequent value (ties to the smallest) for string columns. One entry per
    column at most, so the result is bounded by the schema."""
    from tablescope.operators.profile import numeric_summary, value_summary

    out: dict[str, object] = {}
    num = [f for f in df.schema.fields if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double")]
    if num:
        summary = numeric_summary(df, [f.name for f in num], exact=medians_exact)
        for r in summary.where("n_missing > 0").select("column_name", "median").collect():
            out[r["column_name"]] = r["median"]
    strs = [f.name for f in df.schema.fields if is_string(f.dataType)]
    if strs:
        for r in value_summary(df, strs).where("n_missing > 0").select("column_name", "mode").collect():
            out[r["column_name"]] = r["mode"]
    return out


def impute_missing(df: DataFrame, fills: dict[str, object] | None = None) -> DataFrame:
    """Numeric gaps (null or NaN) take the column's exact median, string gaps its
    most frequent value. Values are computed over the whole table first; a
    column without any value keeps its gaps. Integer columns whose median is
    fractional become double."""
    fills = fill_values(df) if fills is None else fills
    out = []
    for f in df.schema.fields:
        v = fills.get(f.name)
        c = col(f.name)
        if v is None or is_temporal(f.dataType):
            out.append(c)
            continue
        dt = f.dataType
        if isinstance(v, float) and isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) and not v.is_integer():
            dt = T.DoubleType()
        out.append(F.when(missing(f.name, f.dataType), F.lit(v).cast(dt)).otherwise(c.cast(dt)).alias(f.name))
    return df.select(*out)


__all__ = [
    "dataset_stats",
    "missing_by_column",
    "duplicate_rows",
    "quality_record",
    "drop_duplicates",
    "impute_missing",
    "fill_values",
    "clean_value",
]
