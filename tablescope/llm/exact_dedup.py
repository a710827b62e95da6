"""Exact duplicates, found with two Bloom filters.

A first pass sets, for every row's hash, its bits in a "seen" filter; bits that
are set a second time also go to a "repeated" filter. A hash whose bits are all
in the second filter may have occurred twice; any other hash is certainly unique,
and its row passes straight through. Only the possibly repeated rows are shuffled
and grouped by their full SHA-256.

The filter has about 16 bits a row up to a fixed size (32 MB a filter). Beyond
that it fills up, and more unique rows take the exact way: results stay the same.
Texts are equal when they are identical after replacing each run of ASCII
whitespace by one space. A null text counts as empty. Of equal texts the row with
the smallest id stays; rows repeated with the same id count as members of their group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablescope.llm.frames import WHITESPACE, column, stage, text_of
from tablescope.sources.tables import read_table

MAX_BITS = 1 << 28
PROBES = 4
SEGMENT = 1 << 16  # bytes of a filter that are merged as one row
BUILD_TASKS = 256


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE, " ")


def bit_positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``PROBES`` positions per hash, by double hashing."""
    h = hashes.astype(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return (h + np.arange(PROBES, dtype=np.uint64)[:, None] * step) & np.uint64(bits - 1)


def _add(seen: np.ndarray, again: np.ndarray, hashes: np.ndarray) -> None:
    """Marks hashes in both boolean filters. A hash that occurs twice sets all its
    bits twice, whether inside this batch or against earlier ones."""
    pos = bit_positions(hashes, len(seen)).ravel()
    # one hash may probe a bit twice only when its step wraps; that adds a false hit at most
    unique, counts = np.unique(pos, return_counts=True)
    again[unique[(counts > 1) | seen[unique]]] = True
    seen[unique] = True


def build_filter(hashes: DataFrame, rows: int, repeated: bool = True) -> np.ndarray:
    """The packed "repeated" or else "seen" filter over the one long column of ``hashes``."""
    bits = 1 << int(np.clip(np.ceil(np.log2(max(rows, 1) * 16)), 19, np.log2(MAX_BITS)))
    name = hashes.columns[0]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(bits, bool), np.zeros(bits, bool)
        for b in batches:
            _add(seen, again, column(b, name).to_numpy(zero_copy_only=False))
        packed = [np.packbits(x).reshape(-1, SEGMENT) for x in (seen, again)]
        for i, (s, a) in enumerate(zip(*packed)):
            if s.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "seen": [s.tobytes()], "again": [a.tobytes()]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        seen, again = np.zeros(SEGMENT, np.uint8), np.zeros(SEGMENT, np.uint8)
        for s, a in zip(group["seen"], group["again"]):
            s = np.frombuffer(s, np.uint8)
            again |= np.frombuffer(a, np.uint8) | (seen & s)
            seen |= s
        return pd.DataFrame({"segment": [group["segment"].iloc[0]], "bits": [(again if repeated else seen).tobytes()]})

    parts = hashes.coalesce(BUILD_TASKS).mapInArrow(local, "segment int, seen binary, again binary")
    out = np.zeros((bits // 8 // SEGMENT, SEGMENT), np.uint8)
    for r in parts.groupBy("segment").applyInPandas(merge, "segment int, bits binary").toLocalIterator():
        out[r.segment] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def filter_test(spark: SparkSession, packed: np.ndarray) -> Callable[[Column], Column]:
    """A column function: true where a hash may be in the filter."""
    shared = spark.sparkContext.broadcast(packed)

    @pandas_udf("boolean")
    def maybe_there(h: pd.Series) -> pd.Series:
        filt = shared.value
        pos = bit_positions(h.to_numpy(), len(filt) * 8)
        hit = (filt[pos >> np.uint64(3)] >> (np.uint64(7) - (pos & np.uint64(7))).astype(np.uint8)) & 1
        return pd.Series(hit.all(axis=0))

    return maybe_there


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the id that stays, the group's size, whether this
    row stays, and the SHA-256 of the normalised text."""
    keys = stage(docs.select("doc_id", F.sha2(normalised(text_of()), 256).alias("text_sha256")), "dedup-keys")
    h = F.xxhash64("text_sha256")
    test = filter_test(docs.sparkSession, build_filter(keys.select(h.alias("h")), keys.count()))
    flagged = stage(keys.withColumn("maybe", test(h)), "dedup-flagged")
    unique = flagged.where(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    maybe = flagged.where("maybe").select("doc_id", "text_sha256")
    # written first, so that both sides of the join arrive unsorted and a hot group can be split
    groups = stage(maybe.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "dedup-groups")
    shared = maybe.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return unique.unionByName(shared).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without later copies of a text, all columns kept. Rows that
    are certainly unique are never shuffled. Rows without an id lose to rows with one."""
    names = docs.columns
    keyed = docs.withColumn("__key", F.sha2(normalised(text_of()), 256)).withColumn("__hash", F.xxhash64("__key"))
    hashes = stage(keyed.select("__hash"), "dedup-hashes")
    test = filter_test(docs.sparkSession, build_filter(hashes, hashes.count()))
    keyed = keyed.withColumn("__maybe", test(F.col("__hash")))
    row = F.struct(*[F.col(f"`{n}`") for n in names])
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    first = keyed.where("__maybe").groupBy("__key").agg(F.min_by(row, order).alias("__row"))
    return keyed.where(~F.col("__maybe")).select(*[F.col(f"`{n}`") for n in names]).unionByName(first.select("__row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate group of every row of ``documents``."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
