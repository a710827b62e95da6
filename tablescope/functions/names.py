"""Name rules: which columns look like IDs, times, measures or targets.

Every test is a lower-case substring test on the column name. The word lists
are the ones the analysis service has always used, kept here as plain data so
callers can pass their own.
"""

from __future__ import annotations

# Words that mark a column as an identifier (excluded from correlations and dashboards).
ID_WORDS = ("id", "index", "serial", "key", "uuid", "code", "rownum")

# Words that mark a column name as time-like.
DATETIME_WORDS = ("date", "time", "year", "month", "day", "timestamp", "created")

# Words that mark a numeric column as the key measure (KPI).
KPI_WORDS = ("revenue", "sales", "profit", "price", "fare", "amount", "salary", "total", "margin", "marks", "score")

# Words that mark a column as a classification target, in the order they are tried.
TARGET_WORDS = (
    "survived", "churn", "is_canceled", "canceled", "cancellation", "default", "fraud", "attrition",
    "outcome", "label", "target", "class", "status", "y", "response", "result", "converted",
    "purchased", "clicked", "approved", "rejected", "will_buy", "is_fraud", "is_default", "is_churn",
    "is_converted",
)

# Business domains recognised from column names, first match wins.
DOMAIN_WORDS = (
    ("Hotel & Hospitality", ("hotel", "booking", "reservation", "resort", "stays")),
    ("Sales & E-Commerce", ("sales", "revenue", "order", "discount", "product", "price")),
    ("HR & Talent", ("employee", "salary", "attrition", "hire", "department")),
    ("Finance & Banking", ("loan", "default", "balance", "credit", "transaction")),
    ("Healthcare", ("patient", "diagnosis", "hospital", "treatment", "disease")),
)
GENERIC_DOMAIN = "Generic Business"


def has_word(name: str, words) -> bool:
    low = name.lower()
    return any(w in low for w in words)


def is_id_like(name: str, words=ID_WORDS) -> bool:
    return has_word(name, words)


def is_datetime_name(name: str, words=DATETIME_WORDS) -> bool:
    return has_word(name, words)


def is_target_name(name: str, words=TARGET_WORDS) -> bool:
    return has_word(name, words)


def domain_label(columns, domains=DOMAIN_WORDS) -> str:
    """The first domain whose words occur in any column name."""
    lows = [c.lower() for c in columns]
    for label, words in domains:
        if any(w in c for c in lows for w in words):
            return label
    return GENERIC_DOMAIN
