"""Intent tagging of free-text questions.

Each question is lower-cased and stripped of white space at both ends; the
first rule group with a keyword occurring anywhere in it gives the intent and
its fixed confidence. Matching is plain substring search with no word
boundaries, so 'they' matches the greeting keyword 'hey'. The rules compile to
one ``CASE WHEN ... contains ...`` expression that runs inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The service's intent rules, tried in this order: (intent, keywords, confidence).
# Keywords are matched as written, spaces included ('hi ' keeps its trailing space).
INTENT_RULES: tuple[tuple[str, tuple[str, ...], float], ...] = (
    ("greeting", ("hello", "hi ", "hey", "help", "what can you do", "capabilities", "capabilities"), 0.95),
    ("row_count", ("how many rows", "row count", "record count", "number of rows", "total rows", "size of"), 0.98),
    ("col_count", ("how many column", "column count", "number of column", "how many features", "feature count"), 0.98),
    ("list_columns", ("column names", "list column", "what are the column", "headers", "fields", "attributes", "what columns"), 0.95),
    ("missing", ("missing", "null", "na values", "nan", "empty cells", "incomplete", "nulls"), 0.97),
    ("duplicates", ("duplicate", "repeated rows", "duplicates"), 0.97),
    ("quality", ("quality", "data health", "how clean", "cleanliness"), 0.92),
    ("dataset_type", ("dataset type", "what type", "type of data", "what kind", "category of data"), 0.90),
    ("insights", ("insight", "finding", "key finding", "tell me something", "interesting", "analysis result", "what did you find"), 0.93),
    ("recommendations", ("recommend", "suggestion", "what should i", "next step", "improve", "advise", "business action"), 0.93),
    ("predictions", ("predict", "model", "accuracy", "ml", "machine learning", "classifier", "target variable", "forecast", "churn", "risk"), 0.95),
    ("summary", ("summary", "overview", "tell me about", "describe", "what is this", "give me a", "summarize", "explain this dataset"), 0.92),
    ("correlations", ("correlat", "relationship", "related", "depend", "association", "co-vary", "linked"), 0.93),
    ("data_types", ("data type", "dtype", "column type", "what type is", "numeric column", "categorical column", "type of column"), 0.94),
    ("top_values", ("top values", "most common", "frequent", "most frequent", "value count", "distribution of", "unique value"), 0.90),
    ("charts", ("chart", "graph", "visualization", "plot", "what charts", "what graphs", "generated chart"), 0.88),
    ("cleaning", ("clean", "cleaning log", "what was cleaned", "preprocessing", "imputed"), 0.90),
    ("explain_col", ("explain", "tell me about column", "what is", "what does column", "describe column"), 0.80),
)
FALLBACK_INTENT = ("general", 0.5)

# White space as Python's str.strip sees it: Unicode White_Space plus the ASCII separators 0x1C-0x1F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def normalize_question(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), _EDGE_SPACE, "")


def rule_index(text: Column, rules: Sequence[tuple[str, Sequence[str], float]] = INTENT_RULES) -> Column:
    """0-based index of the first rule group with a keyword in the text; len(rules) when none."""
    q = F.coalesce(normalize_question(text), F.lit(""))
    idx = None
    for i, (_label, words, _c) in enumerate(rules):
        hit = F.lit(False)
        for w in dict.fromkeys(words):
            hit = hit | q.contains(w)
        idx = F.when(hit, F.lit(i)) if idx is None else idx.when(hit, F.lit(i))
    return idx.otherwise(F.lit(len(rules)))


def tag_intent(text: Column, rules: Sequence[tuple[str, Sequence[str], float]] = INTENT_RULES) -> Column:
    """A struct (intent, confidence) for a text column; null or empty text is 'general'."""
    labels = F.array(*[F.lit(r[0]) for r in rules], F.lit(FALLBACK_INTENT[0]))
    confs = F.array(*[F.lit(float(r[2])) for r in rules], F.lit(FALLBACK_INTENT[1]))
    i = rule_index(text, rules) + 1
    return F.struct(F.element_at(labels, i).alias("intent"), F.element_at(confs, i).alias("confidence"))


def tag_questions(df: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus intent and confidence for every row of ``df``; the rules are
    evaluated once per row, then mapped to label and confidence."""
    rules = INTENT_RULES
    labels = F.array(*[F.lit(r[0]) for r in rules], F.lit(FALLBACK_INTENT[0]))
    confs = F.array(*[F.lit(float(r[2])) for r in rules], F.lit(FALLBACK_INTENT[1]))
    staged = df.select(*keep, (rule_index(F.col(text), rules) + 1).alias("_rule"))
    return staged.select(*keep, F.element_at(labels, F.col("_rule")).alias("intent"), F.element_at(confs, F.col("_rule")).alias("confidence"))


def rules_as_sql_case(text_sql: str, rules=INTENT_RULES) -> tuple[str, str]:
    """The same rules as portable SQL CASE expressions over an already normalised text."""
    def lit(s):
        return "'" + s.replace("'", "''") + "'"

    arms_i, arms_c = [], []
    for label, words, c in rules:
        cond = " OR ".join(f"contains({text_sql}, {lit(w)})" for w in dict.fromkeys(words))
        arms_i.append(f"WHEN {cond} THEN {lit(label)}")
        arms_c.append(f"WHEN {cond} THEN {c}")
    return (
        "CASE " + " ".join(arms_i) + f" ELSE {lit(FALLBACK_INTENT[0])} END",
        "CASE " + " ".join(arms_c) + f" ELSE {FALLBACK_INTENT[1]} END",
    )
