"""Exact quantiles with bounded memory per task.

``percentile`` and ``median`` keep every distinct value of a group in one
aggregation buffer, so a global median of a continuous column over a very large
table would land in a single task. Two other ways are used here.

*Any number of groups, of any size.* Rows are counted by group and value, so a group
is spread over tasks by its values. The wanted ranks are then looked up in counts by
ever finer cells of a logarithmic grid: first among all cells of a group, then inside
the one that holds the rank, at last among its values. Each step sees at most 70,000
cells, and the last one values that differ by a millionth.

*Few groups (one a column, say).* A first pass takes counts and a mergeable sketch
that brackets each wanted rank between two values; the second counts what lies below
and inside. Both combine before the shuffle, so no row is shuffled at all. A bracket that
misses its rank raises instead of answering wrongly.

Positions follow linear interpolation at p * (n - 1) over the sorted values
(0-based), as NumPy, pandas and Spark's ``percentile`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000
GRID = (2.0**4, 2.0**20)  # cells for each doubling of the value


def _interpolated(x0: Column, x1: Column, position: Column) -> Column:
    below, above = F.floor(position), F.ceil(position)
    return F.when(below == above, x0).when(position - below == 0.5, (x0 + x1) / 2.0).otherwise((above - position) * x0 + (position - below) * x1)


def _cell(v: Column, fineness: float) -> Column:
    """The grid cell of a value; larger values never lie in smaller cells."""
    return F.floor(F.when(v == 0, 0.0).otherwise(F.signum(v) * (F.log2(F.abs(v)) + 1075)) * fineness)


def _selected(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], extra_aggs: Sequence) -> DataFrame:
    """Quantiles by looking up ranks in counts by ever finer cells."""
    group = F.struct(*keys).alias("__q_g")  # equal also where a key is null
    v = F.col(value)
    stats = df.groupBy(*keys).agg(F.count(v).alias("n"), *extra_aggs).withColumn("__q_g", group)
    positions = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[f(p) for p in positions for f in (F.floor, F.ceil)]))
    counts = df.where(v.isNotNull()).groupBy(group, v.alias("__q_v")).agg(F.count(F.lit(1)).alias("__q_c"))
    counts = counts.select("*", *[_cell(F.col("__q_v"), g).alias(f"__q_{i}") for i, g in enumerate(GRID)])
    found = stats.where("n > 0").select("__q_g", ranks.alias("__q_r"), F.lit(0).cast("long").alias("__q_s"))
    inside = ["__q_g"]
    for level in (*[f"__q_{i}" for i in range(len(GRID))], "__q_v"):
        sums = counts.select(*inside, level, "__q_c") if len(inside) == 1 else counts.join(found, inside).select(*inside, level, "__q_c")
        sums = sums.groupBy(*inside, level).agg(F.sum("__q_c").alias("__q_c")).join(found, inside)
        end = F.col("__q_s") + F.sum("__q_c").over(Window.partitionBy(*inside).orderBy(level).rowsBetween(Window.unboundedPreceding, 0))
        sums = sums.withColumn("__q_e", end).withColumn("__q_s", F.col("__q_e") - F.col("__q_c"))
        here = F.filter("__q_r", lambda r: (r >= F.col("__q_s")) & (r < F.col("__q_e")))
        inside = ["__q_g", level]
        found = sums.select(*inside, here.alias("__q_r"), "__q_s").where(F.size("__q_r") > 0)
    at = found.select("__q_g", F.explode("__q_r").alias("r"), "__q_v").groupBy("__q_g").agg(F.map_from_entries(F.collect_list(F.struct("r", "__q_v"))).alias("__q_at"))
    quantiles = [_interpolated(F.col("__q_at")[F.floor(p)], F.col("__q_at")[F.ceil(p)], p).alias(name) for name, p in zip(names, positions)]
    return stats.join(at, "__q_g", "left").select(*[c for c in stats.columns if c != "__q_g"], *quantiles)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    extra_aggs: Sequence = (),
    few_groups: bool = False,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    ``df`` holds rows ``keys..., value, ...`` where value is a double; nulls are
    skipped (turn NaN into null first). Returns ``keys..., n, <extra aggregates>,
    <name per prob>`` with one row per group; a group without values has n = 0
    and null quantiles. ``extra_aggs`` are aggregate columns computed in the
    first pass over the same rows, so simple statistics cost no extra scan.
    ``few_groups`` says that the schema bounds the number of groups, as for one group a
    column; rows are then not shuffled at all. ``accuracy`` is that of their brackets.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    if not few_groups:
        return _selected(df, keys, value, probs, names, extra_aggs)
    v = F.col(value)
    margin = 3.0 / accuracy
    fracs: list[float] = []
    for p in probs:
        fracs += [max(0.0, p - margin), min(1.0, p + margin)]

    # Pass 1: group size and range, and a sketch that only groups too large to take whole need.
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("__q_n"),
        F.min(v).alias("__q_min"),
        F.max(v).alias("__q_max"),
        F.percentile_approx(v, fracs, accuracy).alias("__q_approx"),
        *extra_aggs,
    )
    extra_names = [c for c in stats.columns if c not in set(keys) | {"__q_n", "__q_min", "__q_max", "__q_approx"}]
    small = F.col("__q_n") <= accuracy
    brackets = stats.select(
        *keys,
        "__q_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("__q_p"),
                        (F.lit(float(p)) * (F.col("__q_n") - 1)).alias("__q_pos"),
                        F.when(small, F.col("__q_min")).otherwise(F.col("__q_approx")[2 * i]).alias("__q_lo"),
                        F.when(small, F.col("__q_max")).otherwise(F.col("__q_approx")[2 * i + 1]).alias("__q_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("__q_b"),
    ).select(*keys, "__q_n", "__q_b.*")

    found = brackets.where(F.col("__q_n") > 0)
    # Pass 2: count below / inside (per distinct value) / above each bracket.
    tag = F.when(v < F.col("__q_lo"), 0).when(v > F.col("__q_hi"), 2).otherwise(1)
    counted = (
        df.where(v.isNotNull())
        .join(F.broadcast(found), keys)
        .select(*keys, "__q_n", "__q_p", "__q_pos", tag.alias("__q_tag"), F.when(tag == 1, v).alias("__q_v"))
        .where(F.col("__q_tag") < 2)
        .groupBy(*keys, "__q_n", "__q_p", "__q_pos", "__q_tag", "__q_v")
        .agg(F.count(F.lit(1)).alias("__q_c"))
    )
    w = Window.partitionBy(*keys, "__q_p").orderBy("__q_tag", "__q_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("__q_end", F.sum("__q_c").over(w)).withColumn("__q_start", F.col("__q_end") - F.col("__q_c"))
    r0 = F.floor(F.col("__q_pos"))
    r1 = F.ceil(F.col("__q_pos"))
    covers0 = (F.col("__q_start") <= r0) & (r0 < F.col("__q_end"))
    covers1 = (F.col("__q_start") <= r1) & (r1 < F.col("__q_end"))
    picked = ranked.groupBy(*keys, "__q_n", "__q_p", "__q_pos").agg(
        F.max(F.when(covers0, F.col("__q_v"))).alias("__q_x0"),
        F.max(F.when(covers1, F.col("__q_v"))).alias("__q_x1"),
        F.max(F.when((covers0 | covers1) & (F.col("__q_tag") != 1), 1).otherwise(0)).alias("__q_miss"),
    )
    checked = F.when(F.col("__q_miss") == 0, _interpolated(F.col("__q_x0"), F.col("__q_x1"), F.col("__q_pos"))).otherwise(
        F.raise_error(F.lit("exact quantile bracket missed its rank")).cast("double")
    )
    answer = picked.select(*keys, "__q_n", "__q_p", checked.alias("__q_q"))
    wide = answer.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__q_p") == i, F.col("__q_q"))).alias(name) for i, name in enumerate(names)],
    )
    return stats.select(*keys, F.col("__q_n").alias("n"), *extra_names).join(wide, keys, "left")
