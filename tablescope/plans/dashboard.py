"""Automatic charts: one resolved request, or a varied dashboard chosen from column roles.

The dashboard scores every chart that the columns allow. A chart is worth more the
better its columns' value counts suit its type; each chart already chosen lowers the
worth of others with its type or its columns, so the choice spreads over both. Up to
six charts with the highest worth at their turn are shown. A table that allows none
gets its row and column counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import is_id_like
from tablescope.plans.chart_data import Spec, chart_rows
from tablescope.plans.resolve import resolve_requests
from tablescope.plans.roles import CHOOSE_LIMIT, column_facts

MAX_CHARTS = 6
MAX_GROUPS = 40
SAME_TYPE = 0.35  # what a chart keeps of its worth for each one of its type already shown
SAME_COLUMN = 0.7  # and for each use of one of its columns


def auto_chart(df: DataFrame, dataset: str, x: str, y: str | None, chart_type: str = "auto", aggregation: str | None = "count", key: str | None = None) -> DataFrame:
    """One chart request resolved against the table, with its data in tidy rows and the
    chart fields repeated on every row."""
    spark = df.sparkSession
    facts = column_facts(df, dataset, [df.columns[0], x, y])
    req = spark.createDataFrame([(dataset, x, y, chart_type, aggregation)], "dataset string, x_axis string, y_axis string, chart_type string, aggregation string")
    r = resolve_requests(req, facts).collect()[0]
    spec = Spec(r["chart_type_resolved"], r["x"], r["y"], r["aggregation_resolved"])
    rows = chart_rows(df, [spec], key)
    return rows.select(
        F.lit(r["chart_type_resolved"]).alias("chart_type"),
        F.lit(r["title"]).alias("title"),
        F.lit(r["recommended"]).alias("recommended"),
        F.lit(bool(r["is_ideal"])).alias("is_ideal"),
        F.lit(r["x_label"]).alias("x_label"),
        F.lit(r["y_label"]).alias("y_label"),
        "ord", "label", "series", "x_value", "value", "count",
    )


def _fit(n: int, best: int) -> float:
    """1 when a column has the number of values that suits a chart, less with every doubling away from it."""
    return 1 / (1 + abs(math.log2(max(n, 1) / best)))


def possible_charts(facts: list) -> list[tuple[float, tuple[str, str, str | None, str, str]]]:
    """Every chart the columns allow, as (worth, (type, x, y, aggregation, title))."""
    usable = [r for r in sorted(facts, key=lambda r: r["ordinal"]) if not is_id_like(r["column_name"]) and r["n_distinct"] > 1]
    times = [r["column_name"] for r in usable if r["datetime_like"]]
    groups = {r["column_name"]: r["n_distinct"] for r in usable if not r["datetime_like"] and r["n_distinct"] <= (CHOOSE_LIMIT if r["numeric"] else MAX_GROUPS)}
    measures = {r["column_name"]: r["n_distinct"] for r in usable if r["numeric"] and r["column_name"] not in groups}
    charts: list = []
    for g, n in groups.items():
        charts.append((0.8 * _fit(n, 10), ("bar", g, None, "count", f"Rows per {g}")))
        charts.append((0.8 * _fit(n, 4), ("pie", g, None, "count", f"Share of {g}")))
        charts += [(0.9 * _fit(n, 8), ("bar", g, m, "mean", f"Mean {m} by {g}")) for m in measures]
    for m, n in measures.items():
        charts.append((0.9 * min(1.0, n / 30), ("histogram", m, None, "count", f"Distribution of {m}")))
        charts += [(1.0, ("line", t, m, "mean", f"Mean {m} over {t}")) for t in times]
        charts += [(0.6 * min(1.0, n / 50, k / 50), ("scatter", m, o, "count", f"{o} against {m}")) for o, k in measures.items() if o > m]
    if len(measures) > 1:
        charts.append((0.25 * min(len(measures), 4), ("heatmap", next(iter(measures)), None, "count", "Correlation of numeric columns")))
    return charts


def choose_dashboard(facts: list) -> list[tuple[str, str, str | None, str, str]]:
    """(chart_type, x, y, aggregation, title) of the most worthwhile charts that differ
    in type and columns; ties go to the earlier column."""
    left, chosen = possible_charts(facts), []
    while left and len(chosen) < MAX_CHARTS:

        def worth(candidate) -> float:
            value, (kind, x, y, *_) = candidate
            for other, a, b, *_ in chosen:
                value *= SAME_TYPE if other == kind else 1
                value *= SAME_COLUMN ** len({x, y} & {a, b} - {None})
            return value

        best = max(left, key=worth)
        left.remove(best)
        chosen.append(best[1])
    return chosen


def auto_dashboard(df: DataFrame, dataset: str, key: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Up to six varied charts for a table, with their data in tidy rows:
    (slot, chart_type, title, x, y, ord, label, series, x_value, value, count)."""
    spark: SparkSession = df.sparkSession
    facts = column_facts(df, dataset).collect()
    charts = choose_dashboard(facts)
    if not charts:
        n = df.count()
        return spark.createDataFrame(
            [(1, "bar", "Dataset size", "metric", None, 1, "rows", None, None, float(n), n), (1, "bar", "Dataset size", "metric", None, 2, "columns", None, None, float(len(df.columns)), len(df.columns))],
            "slot int, chart_type string, title string, x string, y string, ord int, label string, series string, x_value double, value double, count bigint",
        )
    specs = [Spec(t, x, y, a) for t, x, y, a, _ in charts]
    rows = chart_rows(df, specs, key, work_dir=work_dir)
    slots = spark.createDataFrame(
        [(i + 1, t, x, y, a, title) for i, (t, x, y, a, title) in enumerate(charts)],
        "slot int, chart_type string, x string, y string, aggregation string, title string",
    )
    cond = (
        (rows["chart_type"] == slots["chart_type"]) & (rows["x"] == slots["x"]) & rows["y"].eqNullSafe(slots["y"]) & (rows["aggregation"] == slots["aggregation"])
    )
    return rows.join(F.broadcast(slots), cond).select(
        slots["slot"], slots["chart_type"], slots["title"], slots["x"], slots["y"], "ord", "label", "series", "x_value", "value", "count"
    )
