"""Column profiles of workbooks: storage type, gaps, distinct values, means and time spans.

Cells are first counted by column, kind and value; types, distinct values and means all
come from these counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.sources.uploads import BOOL_TOKENS, INT_SHAPE, NUMBER_SHAPE, is_na


def profile_workbooks(cells: DataFrame) -> DataFrame:
    """One row per column of every workbook whose ``cells`` are given (file_id, row_no, ordinal,
    column_name, value, kind), or one with ordinal 0 for a workbook without data.

    A column of dates and gaps is 'datetime64'. Otherwise whole numbers make an 'int64'
    column if nothing is missing, and numbers 'float64'; text that reads as a number counts as one,
    and so do booleans (1 and 0) beside gaps or numbers. Booleans alone are 'bool', all
    else is 'object', where equal texts of different kinds are different values."""
    column = ["file_id", "ordinal", "column_name"]
    value, kind, c = F.col("value"), F.col("kind"), F.col("c")
    present = kind.isNotNull() & (kind != "error") & ~((kind == "text") & is_na(value))
    number = F.when(kind == "bool", (value == "True").cast("double")).when((kind == "number") | ((kind == "text") & value.rlike(NUMBER_SHAPE)), F.trim(value).try_cast("double"))
    whole = F.when(kind == "text", value.rlike(INT_SHAPE)).otherwise(number == F.floor(number))
    counts = cells.where("row_no > 0").groupBy(*column, "kind", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.select(*column, kind, value, c, present.alias("present"), number.alias("x"), whole.alias("whole"))

    def rows(test: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("present") & test, c)), F.lit(0))

    true_or_false = (kind == "bool") | ((kind == "text") & value.isin(list(BOOL_TOKENS)))
    facts = counts.groupBy(*column).agg(
        F.sum("c").alias("n_rows"), rows(F.lit(True)).alias("held"), rows(kind == "date").alias("dates"), rows(true_or_false).alias("bools"),
        rows(F.col("x").isNotNull()).alias("numbers"), rows(F.col("x").isNotNull() & F.col("whole")).alias("wholes"),
    )
    full = F.col("held") == F.col("n_rows")
    dtype = (
        F.when((F.col("held") > 0) & (F.col("dates") == F.col("held")), "datetime64")
        .when(full & (F.col("bools") == F.col("held")), "bool")
        .when(full & (F.col("wholes") == F.col("held")), "int64")
        .when(F.col("numbers") == F.col("held"), "float64")
        .otherwise("object")
    )
    types = facts.select(*column, "n_rows", (F.col("n_rows") - F.col("held")).alias("n_missing"), dtype.alias("dtype"))
    numeric = F.col("dtype").isin("int64", "float64")
    x = F.when(numeric & ~F.isnan("x"), F.when(F.col("x") == 0, 0.0).otherwise(F.col("x")))
    plain = F.when(kind == "number", F.col("x").cast("string")).otherwise(value)
    same = F.when(numeric, x.cast("string")).when(F.col("dtype") == "bool", F.lower(value)).otherwise(F.concat_ws(":", kind, plain))
    typed = counts.join(types, column).select(*types.columns, F.when(F.col("present"), same).alias("same"), F.when(F.col("present"), x).alias("x"), F.when(F.col("present") & (F.col("dtype") == "datetime64"), value).alias("time"), "c")
    # equal values of other spelling meet here, so that they count once
    values = typed.groupBy(*types.columns, "same", "x", "time").agg(F.sum("c").alias("c"))
    columns = values.groupBy(*types.columns).agg(
        F.count("same").alias("n_distinct"), (F.sum(F.col("x") * c) / F.sum(F.when(F.col("x").isNotNull(), c))).alias("mean"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )
    names = ["file_id", "status", "ordinal", "column_name", "dtype", "n_rows", "n_missing", "n_distinct", "mean", "first_time", "last_time"]
    none = cells.where("row_no = 0").select("file_id", "ordinal", F.when(kind == "empty", "empty").otherwise("parse_error").alias("status"))
    found = columns.withColumn("status", F.lit("accepted")).select(*names)
    return found.unionByName(none, allowMissingColumns=True)
