"""The analysis report of every accepted upload, computed for all files at once.

Uploads are parsed once; quality, column types, the key measure, the target
and the training guards are then per-file aggregations over the long-form
cells, so a thousand uploads cost the same few jobs as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import DOMAIN_WORDS, GENERIC_DOMAIN, KPI_WORDS
from tablescope.functions.numbers import round_half_up
from tablescope.operators.classify import MAX_CLASSES, MIN_CLASSES, MIN_ROWS
from tablescope.plans.upload_analysis import any_word, detect_upload_targets, findings
from tablescope.plans.upload_models import model_leaderboard
from tablescope.sources.uploads import NUMBER_SHAPE, ParsedUploads


def domain_of_names(names: Column) -> Column:
    """The first domain whose words occur in any of the (lower-cased) names."""
    out = F.lit(GENERIC_DOMAIN)
    for label, words in reversed(DOMAIN_WORDS):
        out = F.when(F.exists(names, lambda n: any_word(n, words)), F.lit(label)).otherwise(out)
    return out


def upload_report(up: ParsedUploads, files: DataFrame) -> DataFrame:
    """One row per accepted upload: domain, size, quality, column kinds, key measure, findings,
    target, whether it can be modelled and how well its best model does on held-out rows,
    with a one-line summary."""
    cells = up.cells()
    catalog = up.catalog()
    quality = up.quality()
    name = F.lower(F.col("column_name"))
    kinds = catalog.groupBy("file_id").agg(
        F.collect_list(name).alias("_names"),
        F.count_if(F.col("is_numeric")).alias("n_numeric"),
        F.count_if(~F.col("is_numeric")).alias("n_categorical"),
        F.min(F.when(F.col("is_numeric") & any_word(name, KPI_WORDS), F.struct("ordinal", "column_name"))).alias("_kpi_named"),
        F.min(F.when(F.col("is_numeric"), F.struct("ordinal", "column_name"))).alias("_kpi_first"),
    )
    kpi = F.coalesce(F.col("_kpi_named"), F.col("_kpi_first"))
    kinds = kinds.select("file_id", "_names", "n_numeric", "n_categorical", kpi.getField("ordinal").alias("_kpi_ord"), kpi.getField("column_name").alias("kpi_column"))
    num = F.when(F.col("value").rlike(NUMBER_SHAPE), F.trim(F.col("value")).try_cast("double"))
    kpi_vals = cells.join(kinds.select("file_id", F.col("_kpi_ord").alias("ordinal")), ["file_id", "ordinal"]).where(~F.isnan(num) | num.isNull())
    kpi_mean = kpi_vals.groupBy("file_id").agg(round_half_up(F.avg(num), 2).alias("kpi_mean"))
    accepted = up.decisions.where(F.col("status") == "accepted").select("file_id")
    targets = detect_upload_targets(catalog, accepted)
    tcol = catalog.select("file_id", F.col("column_name").alias("target_column"), (F.col("n_rows") - F.col("n_missing")).alias("_labelled"), F.col("is_numeric").alias("_t_num"))
    t = targets.join(tcol, ["file_id", "target_column"], "left")
    found = F.sort_array(F.collect_list(F.struct("fact", "column_name", "detail", "value")))  # about ten a file
    best = model_leaderboard(up).where("is_best").select("file_id", F.col("model").alias("best_model"), F.col("accuracy").alias("best_accuracy"))
    j = (
        quality.join(files.select("file_id", "file_name"), "file_id", "left")
        .join(kinds, "file_id", "left")
        .join(kpi_mean, "file_id", "left")
        .join(t, "file_id", "left")
        .join(findings(up).groupBy("file_id").agg(found.alias("findings")), "file_id", "left")
        .join(best, "file_id", "left")
    )
    features = F.col("n_numeric") - F.when(F.col("_t_num"), 1).otherwise(0)
    reason = (
        F.when(F.col("target_column").isNull(), "No suitable target column was found.")
        .when((F.col("n_classes") < MIN_CLASSES) | (F.col("n_classes") > MAX_CLASSES), "The target has too few or too many classes.")
        .when(features < 1, "There is no numeric feature to learn from.")
        .when(F.col("_labelled") < MIN_ROWS, F.format_string("Only %d rows have a target; at least %d are needed.", F.col("_labelled"), F.lit(MIN_ROWS)))
    )
    missing_pct = round_half_up(F.col("missing_cells") * 100.0 / (F.col("n_rows") * F.col("n_columns")), 1)
    domain = domain_of_names(F.col("_names"))
    summary = F.format_string(
        "%s: a %s table of %d rows and %d columns, quality %s (%.2f), %.1f%% missing, %d duplicate rows; target %s.",
        F.col("file_name"), domain, F.col("n_rows"), F.col("n_columns"), F.col("band"), F.col("quality_score"), missing_pct,
        F.col("duplicate_rows"), F.coalesce(F.col("target_column"), F.lit("none")),
    )
    return j.select(
        "file_id", "file_name", domain.alias("domain"), "n_rows", "n_columns", "quality_score", "band",
        missing_pct.alias("missing_pct"), "duplicate_rows", "n_numeric", "n_categorical", "kpi_column", "kpi_mean",
        "target_column", "tier", "n_classes", reason.isNull().alias("modelable"), reason.alias("model_note"),
        "findings", "best_model", "best_accuracy", summary.alias("summary"),
    )
