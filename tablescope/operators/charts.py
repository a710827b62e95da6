"""Chart aggregations: the data behind bars, pies, histograms, boxes, scatters,
heatmaps, lines and grouped bars.

Every chart reduces the table first (grouped aggregation with map-side
combine) and cuts to its key limit afterwards, so the limits bound what leaves
the executors, never what is read. "First k keys" means ascending key order
(binary string order for text); "most frequent" ties go to the smaller key.
Values are rounded half up to 3 dp unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col, dtype_of, numeric_columns, numeric_value, present, string_columns
from tablescope.functions.hashing import DEFAULT_SEED, seeded_hash
from tablescope.functions.datetimes import parse_day, utc_day
from tablescope.functions.moments import correlations
from tablescope.functions.numbers import pct, round_half_up, sturges_bins
from tablescope.functions.quantiles import exact_quantiles

AGGREGATIONS = ("mean", "median", "sum", "count")
WIDE = 16  # numeric columns from which correlations are computed as matrices


def _num(df: DataFrame, name: str) -> Column:
    return numeric_value(name, dtype_of(df, name))


def _present(df: DataFrame, name: str) -> Column:
    return present(name, dtype_of(df, name))


def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with rank 1..k. The limit runs as a per-partition
    top-k (no full sort); the numbering then touches at most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_aggregate(df: DataFrame, key: str, value: str, aggregations: Sequence[str] = AGGREGATIONS, digits: int = 3) -> DataFrame:
    """Mean, exact median, sum and count of the non-missing values of ``value`` per
    non-null ``key``; rows with a missing value still create their group (count 0)."""
    keyed = df.where(col(key).isNotNull()).select(col(key).alias("category"), _num(df, value).alias("v"))
    v = F.col("v")
    extra = [F.avg(v).alias("mean"), F.sum(v).alias("sum")]
    if "median" in aggregations:
        stats = exact_quantiles(keyed, ["category"], "v", [0.5], ["median"], extra_aggs=extra)
    else:
        stats = keyed.groupBy("category").agg(F.count(v).alias("n"), *extra, F.lit(None).cast("double").alias("median"))
    out = {
        "mean": round_half_up(F.col("mean"), digits).alias("mean"),
        "median": round_half_up(F.col("median"), digits).alias("median"),
        "sum": round_half_up(F.col("sum"), digits).alias("sum"),
        "count": F.col("n").cast("bigint").alias("count"),
    }
    return stats.select("category", *[out[a] for a in aggregations])


def aggregate_value(v: Column, aggregation: str) -> Column:
    """One aggregate by name: mean, sum, count; any other name, 'none' included, is count.
    Median goes through ``group_aggregate``, which keeps it exact with bounded memory."""
    if aggregation == "mean":
        return F.avg(v)
    if aggregation == "sum":
        return F.sum(v)
    return F.count(v)


def bar_counts(df: DataFrame, x: str, k: int = 20) -> DataFrame:
    """The k most frequent non-null values of ``x`` with row counts: (rank, category, value)."""
    counts = df.where(col(x).isNotNull()).groupBy(col(x).cast("string").alias("category")).agg(F.count(F.lit(1)).alias("value"))
    ranked = _ranked(counts, [F.col("value").desc(), F.col("category")], k)
    return ranked.select("rank", "category", F.col("value").cast("bigint"))


def bar_aggregate(df: DataFrame, x: str, y: str, aggregation: str = "mean", k: int = 20, digits: int = 3) -> DataFrame:
    """The aggregate of ``y`` per value of ``x`` over complete rows, for the first k keys
    in ascending key order: (category, value)."""
    rows = df.where(col(x).isNotNull() & _present(df, y))
    if aggregation == "median":
        g = group_aggregate(rows, x, y, ["median"], digits).withColumnRenamed("median", "value")
        keyed = g.select(F.col("category").alias("_k"), "value")
    else:
        keyed = rows.groupBy(col(x).alias("_k")).agg(round_half_up(aggregate_value(_num(df, y), aggregation), digits).alias("value"))
    top = keyed.orderBy("_k").limit(k)
    return top.select(F.col("_k").cast("string").alias("category"), F.col("value").cast("double"))


def pie_shares(df: DataFrame, x: str, k: int = 8) -> DataFrame:
    """The k most frequent non-null values of ``x``, each as a percent of those k (1 dp)."""
    top = bar_counts(df, x, k)
    total = F.sum("value").over(Window.partitionBy(F.lit(1)))
    return top.select(F.col("category").alias("name"), pct(F.col("value"), total, 1).alias("value"), F.col("value").alias("count"))


def _label(lo: Column, hi: Column) -> Column:
    return F.concat(lo, F.lit(" – "), hi)


def histogram_integer(df: DataFrame, x: str) -> DataFrame:
    """Histogram with round integer bin widths: Sturges' bin count, the step rounded to
    one significant digit (half to even), bins [lo, lo + step) from the minimum,
    empty bins left out: (lo, label, count)."""
    v = _num(df, x)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.count("v").alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"))
    bins = sturges_bins(F.col("n"))
    s = F.greatest(F.lit(1.0), F.bround((F.col("mx") - F.col("mn")) / bins, 0))
    m = F.pow(F.lit(10.0), F.length(F.col("_s").cast("bigint").cast("string")) - 1)
    step = F.greatest(F.lit(1.0), F.bround(F.col("_s") / F.col("_m"), 0) * F.col("_m"))
    edges = stats.withColumn("_s", s).withColumn("_m", m).select("mn", step.alias("step"))
    binned = vals.crossJoin(F.broadcast(edges)).select(
        (F.col("mn") + F.floor((F.col("v") - F.col("mn")) / F.col("step")) * F.col("step")).alias("lo"), "step"
    )
    counts = binned.groupBy("lo", "step").agg(F.count(F.lit(1)).alias("count"))
    lo = F.col("lo").cast("bigint")
    hi = (F.col("lo") + F.col("step")).cast("bigint")
    return counts.select(lo.alias("lo"), _label(lo.cast("string"), hi.cast("string")).alias("label"), F.col("count").cast("bigint"))


def histogram_float(df: DataFrame, x: str) -> DataFrame:
    """Equal-width histogram over [min, max] (a constant column spans min - 0.5 to
    max + 0.5); bins half-open except the last; empty bins left out; edges printed
    with 2 decimals: (bin_index, label, count). Bin assignment follows the edge
    array, as NumPy does, so a value on an edge lands in the bin the edge opens."""
    v = _num(df, x)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.count("v").alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"))
    const = F.col("mn") == F.col("mx")
    edges = stats.select(
        sturges_bins(F.col("n")).alias("bins"),
        F.when(const, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(const, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("bins"), F.col("hi")).otherwise(F.col("lo") + i * F.col("width"))

    j = vals.crossJoin(F.broadcast(edges))
    i0 = F.least(F.floor((F.col("v") - F.col("lo")) * (F.col("bins") / (F.col("hi") - F.col("lo")))), F.col("bins") - 1)
    j = j.withColumn("i", i0.cast("int"))
    j = j.withColumn("i", F.when(F.col("v") < edge(F.col("i")), F.col("i") - 1).otherwise(F.col("i")))
    j = j.withColumn(
        "i", F.when((F.col("v") >= edge(F.col("i") + 1)) & (F.col("i") != F.col("bins") - 1), F.col("i") + 1).otherwise(F.col("i"))
    )
    counts = j.groupBy("i", "lo", "width", "bins", "hi").agg(F.count(F.lit(1)).alias("count"))
    lo_e = edge(F.col("i"))
    hi_e = edge(F.col("i") + 1)
    label = _label(F.format_string("%.2f", lo_e), F.format_string("%.2f", hi_e))
    return counts.select(F.col("i").cast("int").alias("bin_index"), label.alias("label"), F.col("count").cast("bigint"))


FIVE = ("min", "q1", "median", "q3", "max")


def box_summary(df: DataFrame, x: str, digits: int = 3) -> DataFrame:
    """Min, Q1, median, Q3, max of the non-missing values (linear interpolation), one row."""
    vals = df.select(F.lit(1).alias("_g"), _num(df, x).alias("v"))
    q = exact_quantiles(vals, ["_g"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], extra_aggs=[F.min("v").alias("min"), F.max("v").alias("max")], few_groups=True)
    return q.select(*[round_half_up(F.col(c), digits).alias(c) for c in FIVE])


def first_keys(df: DataFrame, key: str, k: int) -> list:
    """The first k distinct non-null values of ``key`` in ascending order (bounded by k)."""
    return [r[0] for r in df.where(col(key).isNotNull()).select(col(key)).distinct().orderBy(col(key)).limit(k).collect()]


def box_by_group(df: DataFrame, group: str, value: str, k: int = 12, digits: int = 3) -> DataFrame:
    """Five-number summary of ``value`` for each of the first k groups in key order;
    groups without values are dropped after the cut."""
    keys = first_keys(df, group, k)
    rows = df.where(col(group).isin(keys)).select(col(group).cast("string").alias("category"), _num(df, value).alias("v"))
    q = exact_quantiles(rows, ["category"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], extra_aggs=[F.min("v").alias("min"), F.max("v").alias("max")])
    return q.where(F.col("n") > 0).select("category", *[round_half_up(F.col(c), digits).alias(c) for c in FIVE])


def approx_box_by_group(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n, min and max; quartiles from one sketch pass whose rank error
    is at most n/accuracy. Suited to tables too large for two passes."""
    v = _num(df, value)
    rows = df.where(col(group).isNotNull()).select(col(group).cast("string").alias("category"), v.alias("v")).where(F.col("v").isNotNull())
    g = rows.groupBy("category").agg(
        F.count("v").alias("n"),
        F.min("v").alias("min"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("v").alias("max"),
    )
    return g.select(
        "category", F.col("n").cast("bigint"), "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"
    )


def scatter_sample(df: DataFrame, key: str, x: str, y: str, n: int = 200, seed: int = DEFAULT_SEED) -> DataFrame:
    """Complete (x, y) pairs; above n of them, the n with the smallest seeded MD5 of the
    row key. The cut is a per-partition top-n, never a full sort."""
    rows = df.select(col(key).alias("_key"), _num(df, x).alias("x"), _num(df, y).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    top = rows.withColumn("_h", seeded_hash(F.col("_key"), seed=seed)).orderBy("_h", "_key").limit(n)
    return top.select(F.col("_key").alias(key), "x", "y")


def _grid(df: DataFrame, x: str, y: str, k: int, x_name: str, y_name: str) -> DataFrame:
    """Zero-filled counts of (x, y) over complete rows for the first k x keys and all y keys."""
    rows = df.where(col(x).isNotNull() & col(y).isNotNull())
    keys = first_keys(rows, x, k)
    kept = rows.where(col(x).isin(keys))
    counts = kept.groupBy(col(x).cast("string").alias(x_name), col(y).cast("string").alias(y_name)).agg(F.count(F.lit(1)).alias("_c"))
    y_keys = rows.select(col(y).cast("string").alias(y_name)).distinct()
    # every y key meets the k (bounded) x keys as a literal list, so no join product is formed
    grid = y_keys.select(F.explode(F.array(*[F.lit(str(kx)) for kx in keys]).cast("array<string>")).alias(x_name), y_name)
    return grid.join(counts, [x_name, y_name], "left").select(x_name, y_name, F.coalesce("_c", F.lit(0)).cast("bigint").alias("count"))


def crosstab_heatmap(df: DataFrame, x: str, y: str, k: int = 8) -> DataFrame:
    """Co-occurrence counts for the first k ``x`` keys by all ``y`` values, zero-filled: (x, y, count)."""
    return _grid(df, x, y, k, "x", "y")


def grouped_bar(df: DataFrame, x: str, series: str, k: int = 10) -> DataFrame:
    """Counts for the first k ``x`` keys by every ``series`` value, zero-filled: (x, series, count)."""
    return _grid(df, x, series, k, "x", "series")


def correlation(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-null; null when undefined (constant
    column or fewer than 2 rows) instead of a division error."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def pairwise_correlations(df: DataFrame, columns: Sequence[str], include_diagonal: bool = True, all_orders: bool = True) -> DataFrame:
    """(x, y, r, ix, iy) for column pairs with pairwise deletion, from one pass. Many columns
    go through matrix products, as one aggregate for each pair would be too much code."""
    if len(columns) > WIDE:
        names = F.array(*[F.lit(c) for c in columns])
        p = correlations(df.select(F.lit(0).alias("key"), F.array(*[_num(df, c) for c in columns]).alias("v"))).where((F.col("ix") < F.col("iy")) | F.lit(include_diagonal))
        p = p.select(names[F.col("ix")].alias("x"), names[F.col("iy")].alias("y"), "r", "ix", "iy")
        turned = p.where("ix < iy").select(F.col("y").alias("x"), F.col("x").alias("y"), "r", F.col("iy").alias("ix"), F.col("ix").alias("iy"))
        return p.unionByName(turned) if all_orders else p
    cleaned = df.select(*[_num(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = [(i, j) for i in range(len(columns)) for j in range(len(columns)) if (i < j) or (include_diagonal and i == j)]
    if not pairs:
        return df.sparkSession.createDataFrame([], "x string, y string, r double, ix int, iy int")
    wide = cleaned.agg(*[correlation(F.col(f"c{i}"), F.col(f"c{j}")).alias(f"r{i}_{j}") for i, j in pairs])
    cells = []
    for i, j in pairs:
        cells.append(F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"), F.col(f"r{i}_{j}").alias("r"), F.lit(i).alias("ix"), F.lit(j).alias("iy")))
        if all_orders and i != j:
            cells.append(F.struct(F.lit(columns[j]).alias("x"), F.lit(columns[i]).alias("y"), F.col(f"r{i}_{j}").alias("r"), F.lit(j).alias("ix"), F.lit(i).alias("iy")))
    return wide.select(F.inline(F.array(*cells)))


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None, k: int = 6, digits: int = 3) -> DataFrame:
    """Full Pearson matrix of the first k numeric columns (pairwise deletion), undefined r as 0."""
    columns = numeric_columns(df)[:k] if columns is None else list(columns)
    if len(columns) < 2:
        return df.sparkSession.createDataFrame([], "x string, y string, value double")
    p = pairwise_correlations(df, columns)
    return p.select("x", "y", round_half_up(F.coalesce("r", F.lit(0.0)), digits).alias("value"))


def correlation_pairs(df: DataFrame, columns: Sequence[str] | None = None, k: int = 4, digits: int = 2) -> DataFrame:
    """Upper triangle of the first k numeric columns, undefined r left out: (x, y, value)."""
    columns = numeric_columns(df)[:k] if columns is None else list(columns)
    p = pairwise_correlations(df, columns, include_diagonal=False, all_orders=False)
    return p.where(F.col("r").isNotNull()).select("x", "y", round_half_up(F.col("r"), digits).alias("value"))


def time_series(df: DataFrame, x: str, y: str, aggregation: str = "mean", k: int = 50, digits: int = 3) -> DataFrame:
    """The aggregate of ``y`` per day of ``x`` (parsed from 'yyyy-MM-dd' or 'MM/dd/yyyy'
    text, or truncated from a date or timestamp), the k earliest days: (date, value)."""
    from tablescope.functions.columns import is_temporal

    dt = dtype_of(df, x)
    day = utc_day(col(x)) if is_temporal(dt) else parse_day(col(x).cast("string"))
    rows = df.select(day.alias("_d"), _num(df, y).alias("v")).where(F.col("_d").isNotNull() & F.col("v").isNotNull())
    g = rows.groupBy("_d").agg(round_half_up(aggregate_value(F.col("v"), aggregation), digits).alias("value"))
    top = g.orderBy("_d").limit(k)
    return top.select(F.date_format("_d", "yyyy-MM-dd").alias("date"), F.col("value").cast("double"))


def head_series(df: DataFrame, value: str, order_by: str, k: int = 20, digits: int = 2) -> DataFrame:
    """The first k non-missing values of ``value`` in ``order_by`` order, numbered from 1."""
    rows = df.select(col(order_by).alias("_o"), _num(df, value).alias("v")).where(F.col("v").isNotNull())
    top = rows.orderBy("_o").limit(k)
    return top.select(F.row_number().over(Window.orderBy("_o")).cast("int").alias("index"), round_half_up(F.col("v"), digits).alias("value"))


def category_overview(df: DataFrame, column: str | None = None, k_bar: int = 10, k_pie: int = 6) -> DataFrame:
    """For the first string column (or ``column``): top k_bar counts ('bar') and the top
    k_pie as percent of those k_pie ('pie'): (column_name, part, rank, value, count, pct)."""
    column = string_columns(df)[0] if column is None else column
    top = bar_counts(df, column, max(k_bar, k_pie)).cache()
    bar = top.where(F.col("rank") <= k_bar).select(F.lit("bar").alias("part"), "rank", "category", "value", F.lit(None).cast("double").alias("pct"))
    pie_rows = top.where(F.col("rank") <= k_pie)
    total = F.sum("value").over(Window.partitionBy(F.lit(1)))
    pie = pie_rows.select(F.lit("pie").alias("part"), "rank", "category", "value", pct(F.col("value"), total, 1).alias("pct"))
    return bar.unionByName(pie).select(
        F.lit(column).alias("column_name"), "part", "rank", F.col("category").alias("value"), F.col("value").alias("count"), "pct"
    )
