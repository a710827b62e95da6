"""Seeded, reproducible row order for samples and splits.

A row's place is the lower-case hex MD5 of ``'<seed>:' + key``. It depends only
on the row's key, so samples are the same on any partitioning, and any system
with MD5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(*keys: Column, seed: int = DEFAULT_SEED) -> Column:
    parts = [F.lit(f"{seed}")]
    for k in keys:
        parts += [F.lit(":"), k.cast("string")]
    return F.md5(F.concat(*parts))


def micros(ts: Column) -> Column:
    """A timestamp as microseconds since 1970 UTC."""
    return F.unix_micros(ts.cast("timestamp"))
