"""Classification jobs: target detection, model-ready frames, splits, the three
models, the leaderboard, importances and risk bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.hashing import micros
from tablescope.operators import classify as C
from tablescope.sources.tables import ANALYSED_TABLES, read_table

# Row keys that order rows for the seeded samples and splits of each table.
ROW_KEYS = {
    "bookings": lambda df: [F.col("booking_id"), micros(F.col("updated_at"))],
    "passengers": lambda df: [F.col("passenger_id")],
    "subscriptions": lambda df: [F.col("account_id")],
    "shop_sessions": lambda df: [F.col("session_id"), micros(F.col("ingested_at"))],
}


def _metrics_row(t: C.Trained) -> DataFrame:
    return C.model_metrics(t)


def targets_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detected classification target of each analysed table, or none."""
    rows = []
    for name in ANALYSED_TABLES:
        target, tier, n = C.detect_target(read_table(spark, tables_dir, name))
        rows.append((name, target, tier, n))
    return spark.createDataFrame(rows, "table_name string, target_column string, tier int, n_classes bigint")


def subscriptions_training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready subscription rows: the detected target and numeric features, after the guards."""
    df = read_table(spark, tables_dir, "subscriptions")
    target, _, _ = C.detect_target(df)
    feats = C.feature_columns(df, target) if target else []
    rows = C.labelled_rows(df, target) if target else df.limit(0)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(C.target_text(rows, target)).alias("k")).collect()[0] if target else None
    ok = target is not None and C.guard_reason(stats["n"], stats["k"], len(feats), target) is None
    out = rows.select("account_id", F.col(target).alias("target") if target else F.lit(None).cast("string").alias("target"), *[c for c in feats if c != "account_id"])
    return out if ok else out.limit(0)


def subscriptions_encoded_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn of each subscription as a class index in text order."""
    df = C.labelled_rows(read_table(spark, tables_dir, "subscriptions"), "churn")
    return C.encode_label(df, "churn").select("account_id", "churn", "label", "n_classes")


def passengers_imputed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger features with gaps set to their exact medians, ready for training."""
    df = C.labelled_rows(read_table(spark, tables_dir, "passengers"), "survived")
    feats = C.feature_columns(df, "survived")
    medians = C.feature_medians(df, feats)
    filled = C.impute_features(df, feats, medians, prefix="f_")
    return filled.select("passenger_id", "survived", *[F.col(f"f_{c}").alias(c if c != "passenger_id" else "f_passenger_id") for c in feats])


def _hashed_bookings(spark, tables_dir):
    df = C.labelled_rows(read_table(spark, tables_dir, "bookings"), "is_canceled")
    return C.row_hash(df, ROW_KEYS["bookings"](df))


def bookings_training_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of 50,000 bookings rows for model training."""
    top = C.cap_rows(_hashed_bookings(spark, tables_dir), 50_000)
    return top.groupBy("booking_id", "updated_at", "h").agg(F.count(F.lit(1)).alias("copies"))


def bookings_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible stratified 80/20 split of bookings on cancellation."""
    df = _hashed_bookings(spark, tables_dir)
    n_classes = df.select("is_canceled").distinct().limit(3).count()
    split = C.hash_split(df, F.col("is_canceled").cast("string") if n_classes == 2 else None, 0.2)
    return split.groupBy("booking_id", "updated_at", "split", "is_canceled").agg(F.count(F.lit(1)).alias("n_rows"))


def sessions_rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the fast-checkout conversion rule."""
    df = read_table(spark, tables_dir, "shop_sessions")
    pred = df.select(F.col("converted").cast("double").alias("label"), F.when(F.col("checkout_seconds") < 2.0, 1.0).otherwise(0.0).alias("prediction"))
    return C.classification_metrics(pred)


def bookings_lead_time_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk bands of a lead-time based cancellation probability."""
    df = read_table(spark, tables_dir, "bookings").where(F.col("lead_time").isNotNull())
    p = F.least(F.lit(1.0), F.col("lead_time") / 365.0)
    return C.risk_distribution(df, p)


def _prepared(spark, tables_dir, name, target):
    df = read_table(spark, tables_dir, name)
    return C.prepare(df, target, ROW_KEYS[name](df))


def _one_model(spark, tables_dir, name, target, model) -> DataFrame:
    p = _prepared(spark, tables_dir, name, target)
    t = C.TRAINERS[model](p)
    row = _metrics_row(t).collect()
    return spark.createDataFrame(row, "model string, accuracy double, precision double, recall double, f1 double")


def bookings_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression for booking cancellation, scored on the held-out split."""
    return _one_model(spark, tables_dir, "bookings", "is_canceled", C.MODEL_ORDER[0])


def subscriptions_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest for subscription churn, scored on the held-out split."""
    return _one_model(spark, tables_dir, "subscriptions", "churn", C.MODEL_ORDER[1])


def passengers_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees for passenger survival, scored on the stratified held-out split."""
    return _one_model(spark, tables_dir, "passengers", "survived", C.MODEL_ORDER[2])


def bookings_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three models on booking cancellation, compared; one champion."""
    p = _prepared(spark, tables_dir, "bookings", "is_canceled")
    return C.leaderboard(spark, C.train_models(p))


def subscriptions_churn_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top eight drivers of subscription churn by forest importance."""
    p = _prepared(spark, tables_dir, "subscriptions", "churn")
    trained = C.train_models(p, [C.MODEL_ORDER[1]])
    if not trained:
        trained = C.train_models(p, [C.MODEL_ORDER[0]])
    return C.feature_importance(spark, p, trained)


def passengers_auto_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end automatic classification of passengers."""
    df = read_table(spark, tables_dir, "passengers")
    out, _, _ = C.auto_classify(df, ROW_KEYS["passengers"](df))
    return out


def passengers_risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk bands of the champion passenger model's survival probability on the test rows."""
    df = read_table(spark, tables_dir, "passengers")
    _, p, trained = C.auto_classify(df, ROW_KEYS["passengers"](df))
    best = C.best_model(trained)
    return C.risk_distribution(best.scored, C.class_one_probability(best))


SESSIONS_RULE_METRICS_SQL = """
WITH c AS (SELECT converted::DOUBLE AS y, CASE WHEN checkout_seconds < 2.0 THEN 1.0 ELSE 0.0 END AS p, count(*) AS n
           FROM shop_sessions GROUP BY ALL),
k AS (SELECT y AS k FROM c UNION SELECT p FROM c),
per AS (
  SELECT k,
    coalesce((SELECT sum(n) FROM c WHERE y = k), 0) AS actual,
    coalesce((SELECT sum(n) FROM c WHERE p = k), 0) AS predicted,
    coalesce((SELECT sum(n) FROM c WHERE y = k AND p = k), 0) AS tp
  FROM k),
r AS (SELECT actual, tp, CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS pr,
             CASE WHEN actual = 0 THEN 0 ELSE tp / actual END AS rc FROM per)
SELECT round(100.0 * sum(tp) / sum(actual), 1) AS accuracy,
       round(100.0 * sum(pr * actual) / sum(actual), 1) AS precision,
       round(100.0 * sum(rc * actual) / sum(actual), 1) AS recall,
       round(100.0 * sum(CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END * actual) / sum(actual), 1) AS f1
FROM r
"""

BOOKINGS_LEAD_TIME_RISK_SQL = """
WITH p AS (SELECT least(1.0, lead_time / 365.0) AS p FROM bookings WHERE lead_time IS NOT NULL),
b AS (SELECT CASE WHEN p > 0.8 THEN 'High Risk' WHEN p >= 0.4 THEN 'Moderate Risk' ELSE 'Low Risk' END AS category FROM p),
bands AS (SELECT * FROM (VALUES ('High Risk'), ('Moderate Risk'), ('Low Risk')) t(category))
SELECT bands.category, count(b.category)::BIGINT AS count,
       round(100.0 * count(b.category) / (SELECT count(*) FROM b), 1) AS pct
FROM bands LEFT JOIN b USING (category) GROUP BY bands.category
"""

BOOKINGS_TRAINING_SAMPLE_SQL = """
WITH h AS (SELECT booking_id, updated_at, md5('42:' || booking_id::VARCHAR || ':' || epoch_us(updated_at)::VARCHAR) AS h
           FROM bookings WHERE is_canceled IS NOT NULL),
top AS (SELECT * FROM h ORDER BY h LIMIT 50000)
SELECT booking_id, updated_at, h, count(*)::BIGINT AS copies FROM top GROUP BY ALL
"""

BOOKINGS_TRAIN_TEST_SPLIT_SQL = """
WITH h AS (SELECT booking_id, updated_at, is_canceled,
                  md5('42:' || booking_id::VARCHAR || ':' || epoch_us(updated_at)::VARCHAR) AS h
           FROM bookings WHERE is_canceled IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY is_canceled ORDER BY h) AS rn,
             count(*) OVER (PARTITION BY is_canceled) AS n FROM h)
SELECT booking_id, updated_at, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split,
       is_canceled, count(*)::BIGINT AS n_rows
FROM r GROUP BY ALL
"""

SUBSCRIPTIONS_ENCODED_CHURN_SQL = """
WITH v AS (SELECT churn, (row_number() OVER (ORDER BY churn) - 1)::DOUBLE AS label, count(*) OVER () AS k
           FROM (SELECT DISTINCT churn FROM subscriptions WHERE churn IS NOT NULL))
SELECT account_id, churn, label, k::INT AS n_classes FROM subscriptions JOIN v USING (churn)
"""
