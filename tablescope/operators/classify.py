"""Automatic classification: find a target, guard, split, prepare, train three
MLlib models, score and compare them.

Design notes for large inputs:

* The split is reproducible and independent of partitioning: a row's place is
  the seeded MD5 of its key. The test set is the first ``ceil(test_fraction *
  rows)`` rows of each class in that order. Ranks are found without sorting a
  class in one task: rows are first counted per hash prefix bucket (a bounded
  table), the bucket holding the cut is located with a running count over those
  bucket counts, and only the rows of that one bucket are ranked.
* Medians for gap filling are exact (two-pass bracket) and taken from the
  training rows only, so no test information leaks into training.
* The training set is persisted once and shared by the three models.
* Metrics come from the confusion counts, a table of at most classes^2 rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col, dtype_of, is_numeric, is_string, numeric_value
from tablescope.functions.hashing import DEFAULT_SEED, seeded_hash
from tablescope.functions.names import TARGET_WORDS, has_word
from tablescope.functions.numbers import round_half_up
from tablescope.functions.ordering import sorted_positions
from tablescope.functions.quantiles import exact_quantiles
from tablescope.operators.profile import bounded_cardinalities

log = logging.getLogger(__name__)

MODEL_ORDER = ("Logistic Regression", "Random Forest Classifier", "Gradient Boosting Classifier")
MIN_ROWS = 50
MIN_CLASSES, MAX_CLASSES = 2, 10


# ---- target detection ---------------------------------------------------------------------

def detect_target(df: DataFrame, words: Sequence[str] = TARGET_WORDS) -> tuple[str | None, int | None, int | None]:
    """(column, tier, n_classes): the first column named like a target with 2-10 distinct
    values (tier 1); else the first numeric column whose values are exactly {0, 1}
    (tier 2); else the first string column with 2 values (tier 3); else (None, None, None).
    The keyword 'y' makes any name containing that letter a tier-1 candidate."""
    numeric = {c: f"__b{i}" for i, c in enumerate(df.columns) if is_numeric(dtype_of(df, c))}
    ends = [F.array(F.min(numeric_value(c, dtype_of(df, c))), F.max(numeric_value(c, dtype_of(df, c)))).alias(a) for c, a in numeric.items()]
    cards, ends = bounded_cardinalities(df, extra=ends)
    for c in df.columns:
        if has_word(c, words) and MIN_CLASSES <= cards[c] <= MAX_CLASSES:
            return c, 1, cards[c]
    for c, a in numeric.items():
        if cards[c] == 2 and ends[a] == [0, 1]:
            return c, 2, 2
    for c in df.columns:
        if is_string(dtype_of(df, c)) and cards[c] == 2:
            return c, 3, 2
    return None, None, None


def feature_columns(df: DataFrame, target: str) -> list[str]:
    """Every integer or floating column except the target, IDs included, in schema order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name != target]


# ---- guards and preparation ---------------------------------------------------------------

def guard_reason(n_rows: int, n_classes: int, n_features: int, target: str | None = "x") -> str | None:
    """Why a table cannot be modelled, or None when it can."""
    if target is None:
        return "No suitable target column was found."
    if not (MIN_CLASSES <= n_classes <= MAX_CLASSES):
        return f"The target has {n_classes} classes; between {MIN_CLASSES} and {MAX_CLASSES} are needed."
    if n_features < 1:
        return "There is no numeric feature to learn from."
    if n_rows < MIN_ROWS:
        return f"Only {n_rows} rows have a target; at least {MIN_ROWS} are needed."
    return None


def labelled_rows(df: DataFrame, target: str) -> DataFrame:
    """Rows whose target is present (not null, not NaN)."""
    return df.where(numeric_value(target, dtype_of(df, target)).isNotNull() if is_numeric(dtype_of(df, target)) else col(target).isNotNull())


def target_text(df: DataFrame, target: str) -> Column:
    from tablescope.functions.columns import as_text

    return as_text(target, dtype_of(df, target))


MAX_LABELS = 1000  # classes that one model can tell apart


def class_labels(df: DataFrame, target: str) -> list[str]:
    """The distinct target values as text in ascending binary order, at most ``MAX_LABELS``;
    a target with more can't be modelled and raises."""
    text = df.select(target_text(df, target).alias("t")).where("t IS NOT NULL").distinct()
    labels = [r[0] for r in text.limit(MAX_LABELS + 1).collect()]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"{target} has more than {MAX_LABELS} classes")
    return sorted(labels, key=str.encode)


def encode_label(df: DataFrame, target: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Adds ``label`` (double): the target's index among its distinct values in text order.

    Without ``labels``, values are ranked where they lie, however many there are, and
    ``n_classes`` is added too."""
    text = target_text(df, target)
    if labels is not None:
        return df.withColumn("label", (F.array_position(F.array(*[F.lit(x) for x in labels]), text) - 1).cast("double"))
    values = df.select(text.alias("_value")).where("_value IS NOT NULL").distinct()
    ranked = sorted_positions(values, ["_value"], "labels").select("_value", F.col("position").cast("double").alias("label"), F.col("size").cast("int").alias("n_classes"))
    return df.join(ranked, text == F.col("_value"), "left").drop("_value")


def feature_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each feature (null and NaN skipped); one value per feature."""
    if not features:
        return {}
    cells = [F.struct(F.lit(i).alias("i"), numeric_value(c, dtype_of(df, c)).alias("v")) for i, c in enumerate(features)]
    long = df.select(F.inline(F.array(*cells)))
    rows = exact_quantiles(long, ["i"], "v", [0.5], ["median"], few_groups=True).collect()
    return {features[r["i"]]: r["median"] for r in rows}


def impute_features(df: DataFrame, features: Sequence[str], medians: dict[str, float | None], prefix: str = "") -> DataFrame:
    """Features as double with gaps (null or NaN) set to the given medians."""
    out = []
    for c in features:
        v = numeric_value(c, dtype_of(df, c))
        m = medians.get(c)
        out.append((F.coalesce(v, F.lit(m)) if m is not None else v).cast("double").alias(prefix + c))
    return df.select("*", *out) if prefix else df.select(*[x for x in df.columns if x not in set(features)], *out)


# ---- reproducible sampling and splitting --------------------------------------------------

def row_hash(df: DataFrame, keys: Sequence[Column], seed: int = DEFAULT_SEED) -> DataFrame:
    return df.withColumn("h", seeded_hash(*keys, seed=seed))


def cap_rows(df: DataFrame, n: int = 50_000) -> DataFrame:
    """The n rows with the smallest hash ``h`` (all of them when there are fewer); a
    per-partition top-n, never a full sort."""
    return df.orderBy("h").limit(n)


def hash_split(df: DataFrame, stratum: Column | None, test_fraction: float = 0.2, prefix_len: int = 5) -> DataFrame:
    """Adds ``split`` ('test' / 'train'): per stratum, the first ceil(test_fraction * rows)
    rows by hash ``h`` are test. Needs column ``h`` (hex text)."""
    d = df.withColumn("_s", stratum if stratum is not None else F.lit(0)).withColumn("_b", F.substring("h", 1, prefix_len))
    buckets = d.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy("_s")
    b = buckets.select(
        "_s", "_b", "_c",
        F.sum("_c").over(w).alias("_end"),
        F.ceil(F.sum("_c").over(totals) * F.lit(test_fraction)).alias("_k"),
    )
    cut = b.where((F.col("_end") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_end"))).select(
        "_s", F.col("_b").alias("_cut"), (F.col("_k") - (F.col("_end") - F.col("_c"))).alias("_need")
    )
    j = d.join(F.broadcast(cut), "_s", "left")
    plain = j.where(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        "split", F.when(F.col("_cut").isNotNull() & (F.col("_b") < F.col("_cut")), "test").otherwise("train")
    )
    edge = j.where(F.col("_b") == F.col("_cut"))
    rn = F.row_number().over(Window.partitionBy("_s").orderBy("h"))
    edge = edge.withColumn("split", F.when(rn <= F.col("_need"), "test").otherwise("train"))
    edge = edge.coalesce(1)  # one bucket of each stratum, which else leaves a row of empty partitions to every pass over the split
    return plain.unionByName(edge).drop("_s", "_b", "_cut", "_need")


# ---- metrics ------------------------------------------------------------------------------

def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """One row (for each value of the columns ``by``): accuracy and support-weighted precision,
    recall and F1 in percent (1 dp); a per-class ratio with a zero denominator counts as 0."""
    key = [*by, "k"]
    conf = pred.groupBy(*by, F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    actual = conf.groupBy(*by, F.col("y").alias("k")).agg(F.sum("c").alias("actual"))
    predicted = conf.groupBy(*by, F.col("p").alias("k")).agg(F.sum("c").alias("predicted"))
    tp = conf.where(F.col("y") == F.col("p")).select(*by, F.col("y").alias("k"), F.col("c").alias("tp"))
    per = actual.join(predicted, key, "full").join(tp, key, "left").fillna(0, ["actual", "predicted", "tp"])
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual").cast("double")), F.lit(0.0))
    per = per.select(*by, "actual", "tp", prec.alias("pr"), rec.alias("rc"))
    f1 = F.coalesce(F.try_divide(2 * F.col("pr") * F.col("rc"), F.col("pr") + F.col("rc")), F.lit(0.0))
    per = per.withColumn("f1", f1)
    total = F.sum("actual")
    return per.groupBy(*by).agg(
        round_half_up(F.sum("tp") * 100.0 / total, 1).alias("accuracy"),
        round_half_up(F.sum(F.col("pr") * F.col("actual")) * 100.0 / total, 1).alias("precision"),
        round_half_up(F.sum(F.col("rc") * F.col("actual")) * 100.0 / total, 1).alias("recall"),
        round_half_up(F.sum(F.col("f1") * F.col("actual")) * 100.0 / total, 1).alias("f1"),
    )


RISK_BANDS = ("High Risk", "Moderate Risk", "Low Risk")


def risk_distribution(df: DataFrame, p: Column) -> DataFrame:
    """Counts and percent (1 dp) of rows in three bands of a probability: High > 0.8,
    Moderate 0.4-0.8 inclusive, Low < 0.4. Always three rows."""
    band = F.when(p > 0.8, RISK_BANDS[0]).when(p >= 0.4, RISK_BANDS[1]).otherwise(RISK_BANDS[2])
    counts = df.where(p.isNotNull()).groupBy(band.alias("category")).agg(F.count(F.lit(1)).alias("count"))
    bands = df.sparkSession.createDataFrame([(b, i) for i, b in enumerate(RISK_BANDS)], "category string, _o int")
    full = bands.join(F.broadcast(counts), "category", "left").select("category", "_o", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return full.select("category", "count", F.coalesce(round_half_up(F.try_divide(F.col("count") * 100.0, total), 1), F.lit(0.0)).alias("pct"))


# ---- training -----------------------------------------------------------------------------

@dataclass
class Prepared:
    """A split, gap-filled, label-encoded table ready for the three models."""

    target: str
    labels: list[str]
    features: list[str]
    medians: dict[str, float | None]
    train: DataFrame
    test: DataFrame
    n_rows: int

    @property
    def n_classes(self) -> int:
        return len(self.labels)


@dataclass
class Trained:
    name: str
    model: object
    scored: DataFrame
    metrics: dict = field(default_factory=dict)


def prepare(df: DataFrame, target: str, keys: Sequence[Column], test_fraction: float = 0.2, max_rows: int | None = None, seed: int = DEFAULT_SEED) -> Prepared:
    """Label, split and gap-fill: the steps shared by every model."""
    rows = labelled_rows(df, target)
    labels = class_labels(rows, target)
    feats = feature_columns(df, target)
    hashed = row_hash(rows, keys, seed)
    if max_rows is not None:
        hashed = cap_rows(hashed, max_rows)
    stratify = len(labels) == 2
    split = hash_split(hashed, target_text(hashed, target) if stratify else None, test_fraction)
    # models learn from the features alone, so no other column takes room in the cache
    split = encode_label(split, target, labels).select(*[col(c) for c in feats], "label", "split")
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    train_raw = split.where(F.col("split") == "train")
    medians = feature_medians(train_raw, feats)
    n_rows = split.count()
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in feats], outputCol="features", handleInvalid="keep")

    def ready(part: DataFrame) -> DataFrame:
        return assembler.transform(impute_features(part, feats, medians, prefix="f_"))

    train = ready(train_raw).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    test = ready(split.where(F.col("split") == "test"))
    return Prepared(target, labels, feats, medians, train, test, n_rows)


def train_logistic_regression(p: Prepared, max_iter: int = 500) -> Trained:
    """L2-penalised logistic regression (L-BFGS); penalty 1/n_train on the unscaled
    coefficients, the scale of an inverse regularisation strength of 1."""
    n_train = max(1, p.train.count())
    lr = LogisticRegression(maxIter=max_iter, regParam=1.0 / n_train, elasticNetParam=0.0, standardization=False, family="auto")
    model = lr.fit(p.train)
    return Trained(MODEL_ORDER[0], model, model.transform(p.test))


def train_random_forest(p: Prepared, trees: int = 100, depth: int = 8, seed: int = DEFAULT_SEED) -> Trained:
    rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    model = rf.fit(p.train)
    return Trained(MODEL_ORDER[1], model, model.transform(p.test))


def train_gradient_boosting(p: Prepared, stages: int = 50, depth: int = 4, step: float = 0.1, seed: int = DEFAULT_SEED) -> Trained:
    """Gradient-boosted trees. Two classes train one model; more classes train one
    binary model per class and normalise their class-1 probabilities."""
    if p.n_classes == 2:
        gbt = GBTClassifier(maxIter=stages, maxDepth=depth, stepSize=step, seed=seed)
        model = gbt.fit(p.train)
        return Trained(MODEL_ORDER[2], model, model.transform(p.test))
    models = []
    scored = p.test
    for k in range(p.n_classes):
        gbt = GBTClassifier(
            maxIter=stages, maxDepth=depth, stepSize=step, seed=seed, labelCol=f"_y{k}",
            probabilityCol=f"_prob{k}", rawPredictionCol=f"_raw{k}", predictionCol=f"_pred{k}",
        )
        m = gbt.fit(p.train.withColumn(f"_y{k}", (F.col("label") == k).cast("double")))
        models.append(m)
        scored = m.transform(scored)
    ps = [vector_to_array(F.col(f"_prob{k}"))[1] for k in range(p.n_classes)]
    total = sum(ps[1:], ps[0])
    normed = [F.try_divide(x, total) for x in ps]
    best = F.array_position(F.array(*normed), F.array_max(F.array(*normed))) - 1
    scored = scored.withColumn("probability_array", F.array(*normed)).withColumn("prediction", best.cast("double"))
    return Trained(MODEL_ORDER[2], models, scored)


TRAINERS = {
    MODEL_ORDER[0]: train_logistic_regression,
    MODEL_ORDER[1]: train_random_forest,
    MODEL_ORDER[2]: train_gradient_boosting,
}


def class_one_probability(t: Trained) -> Column:
    """Probability of class index 1 for each scored row."""
    if "probability_array" in t.scored.columns:
        return F.col("probability_array")[1]
    return vector_to_array(F.col("probability"))[1]


def model_metrics(t: Trained) -> DataFrame:
    return classification_metrics(t.scored).select(F.lit(t.name).alias("model"), "*")


def train_models(p: Prepared, names: Sequence[str] = MODEL_ORDER) -> list[Trained]:
    """Train the named models; a model that fails is logged and left out."""
    out = []
    for name in names:
        try:
            t = TRAINERS[name](p)
            t.metrics = model_metrics(t).collect()[0].asDict()
            out.append(t)
        except Exception:
            log.exception("%s could not be trained", name)
    return out


def leaderboard(spark, trained: Sequence[Trained]) -> DataFrame:
    """One row per trained model; the best is the highest rounded accuracy, ties to
    logistic regression, then random forest, then gradient boosting."""
    rows = [
        (t.name, MODEL_ORDER.index(t.name), t.metrics["accuracy"], t.metrics["precision"], t.metrics["recall"], t.metrics["f1"])
        for t in trained
    ]
    df = spark.createDataFrame(rows, "model string, _o int, accuracy double, precision double, recall double, f1 double")
    w = Window.orderBy(F.col("accuracy").desc(), F.col("_o"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("model", "rank", "accuracy", "precision", "recall", "f1", (F.col("rank") == 1).alias("is_best"))


def best_model(trained: Sequence[Trained]) -> Trained | None:
    if not trained:
        return None
    return sorted(trained, key=lambda t: (-t.metrics["accuracy"], MODEL_ORDER.index(t.name)))[0]


def feature_importance(spark, p: Prepared, trained: Sequence[Trained], k: int = 8) -> DataFrame:
    """Top k features in percent (1 dp): the forest's impurity importances, or, without a
    forest, the normalised mean absolute logistic-regression coefficients."""
    forest = next((t for t in trained if t.name == MODEL_ORDER[1]), None)
    if forest is not None:
        imp = list(forest.model.featureImportances.toArray())
    else:
        lr = next((t for t in trained if t.name == MODEL_ORDER[0]), None)
        if lr is None:
            return spark.createDataFrame([], "rank int, feature string, importance double")
        coef = lr.model.coefficientMatrix.toArray()
        mean_abs = [float(sum(abs(coef[r][j]) for r in range(len(coef))) / len(coef)) for j in range(len(p.features))]
        s = sum(mean_abs) or 1.0
        imp = [x / s for x in mean_abs]
    rows = [(p.features[i], float(imp[i]), i) for i in range(len(p.features))]
    df = spark.createDataFrame(rows, "feature string, imp double, _o int")
    w = Window.orderBy(F.col("imp").desc(), F.col("_o"))
    top = df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("rank", "feature", round_half_up(F.col("imp") * 100.0, 1).alias("importance"))


def auto_classify(df: DataFrame, keys: Sequence[Column], target: str | None = None, max_rows: int | None = None):
    """Detect the target, guard, prepare, train the three models and compare them.

    Returns (summary DataFrame, Prepared or None, trained models). The summary has one
    row per trained model, or one row with available = false and the reason."""
    spark = df.sparkSession
    schema = "available boolean, message string, target_column string, n_classes int, model string, accuracy double, f1 double, is_best boolean"
    if target is None:
        target, _, _ = detect_target(df)
    if target is None:
        return spark.createDataFrame([(False, guard_reason(0, 0, 0, None), None, None, None, None, None, None)], schema), None, []
    rows = labelled_rows(df, target)
    feats = feature_columns(df, target)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(target_text(rows, target)).alias("k")).collect()[0]
    reason = guard_reason(stats["n"], stats["k"], len(feats), target)
    if reason is not None:
        return spark.createDataFrame([(False, reason, target, int(stats["k"]), None, None, None, None)], schema), None, []
    p = prepare(df, target, keys, max_rows=max_rows)
    trained = train_models(p)
    board = leaderboard(spark, trained)
    out = board.select(
        F.lit(True).alias("available"), F.lit(None).cast("string").alias("message"), F.lit(target).alias("target_column"),
        F.lit(p.n_classes).cast("int").alias("n_classes"), "model", "accuracy", "f1", "is_best",
    )
    return out, p, trained


__all__ = [
    "detect_target", "feature_columns", "guard_reason", "encode_label", "feature_medians", "impute_features",
    "cap_rows", "hash_split", "classification_metrics", "risk_distribution", "prepare", "train_models",
    "leaderboard", "best_model", "feature_importance", "auto_classify", "class_one_probability",
]
