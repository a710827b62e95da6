"""Rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero on the decimal text of the value (Spark's ``round``)."""
    return F.round(c.cast("double"), digits)


def pct(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """100 * numerator / denominator rounded half up; null when the denominator is 0."""
    return round_half_up(F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double")), digits)


def sturges_bins(n: Column) -> Column:
    """Histogram bin count: max(5, min(50, floor(1 + 3.322 * log10(n))))."""
    return F.greatest(F.lit(5), F.least(F.lit(50), F.floor(F.lit(1.0) + F.lit(3.322) * F.log10(n)).cast("int")))
