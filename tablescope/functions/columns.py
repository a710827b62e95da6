"""Column typing, quoting and missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def q(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING_TYPES)


def is_numeric(dt: T.DataType) -> bool:
    """Integer or floating storage: the numeric columns of profiles, charts and models."""
    return is_integral(dt) or is_floating(dt)


def is_numeric_storage(dt: T.DataType) -> bool:
    """Integer, decimal or floating storage: the numeric list of the quality record."""
    return is_numeric(dt) or isinstance(dt, T.DecimalType)


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, TEMPORAL_TYPES)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def fields(df: DataFrame) -> list[T.StructField]:
    return list(df.schema.fields)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def missing(name: str, dt: T.DataType) -> Column:
    """True when a cell is missing: null, or NaN in a floating column."""
    c = col(name)
    if is_floating(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str, dt: T.DataType) -> Column:
    return ~missing(name, dt)


def clean_value(name: str, dt: T.DataType) -> Column:
    """The cell with NaN turned into null, so that every aggregate skips it."""
    c = col(name)
    if is_floating(dt):
        return F.when(~F.isnan(c), c)
    return c


def numeric_value(name: str, dt: T.DataType) -> Column:
    """A numeric cell as double, NaN turned into null and -0.0 into 0.0."""
    v = clean_value(name, dt).cast("double")
    return F.when(v == 0.0, F.lit(0.0)).otherwise(v)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def as_text(name: str, dt: T.DataType) -> Column:
    """A value as text: integers in plain digits, doubles in shortest round-trip
    decimal with '.0' for whole numbers, strings unchanged. NaN becomes null."""
    c = clean_value(name, dt)
    if is_floating(dt):
        c = F.when(c == 0.0, F.lit(0.0)).otherwise(c)
    return c.cast("string")
