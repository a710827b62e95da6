"""Allow and block lists for URLs.

A listed entry is a host and the start of a path; it covers the host, all its
subdomains, and every path that begins with the listed one. The longest matching
entry decides. All entries go into a blocked Bloom filter: an entry's bits lie in
one 64-byte block, so a test touches one cache line. Each URL's possible entries
(host suffixes times listed path lengths) are tested there; only URLs with a
possible hit reach the exact hash join, which removes false positives.

The filter has 16 bits an entry up to 64 MB; longer lists only let more
candidates through to the join. URLs that are null or lack ``://`` have an empty
host and path and match nothing. An entry listed twice with both verdicts blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import read_table

BLOCK_BITS = 512
PROBES = 6
MAX_BLOCKS = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# host, path, verdict
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _probes(key: str, blocks: int) -> tuple[int, int]:
    """An entry's block and its bits there as one mask."""
    h = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"))
    mask = 0
    for i in range(PROBES):
        mask |= 1 << ((h >> (9 * i)) % BLOCK_BITS)
    return (h >> 64) % blocks, mask


class BlockedBloomFilter:
    """A Bloom filter whose entries each set bits in a single block."""

    def __init__(self, size: int):
        self.blocks = int(min(MAX_BLOCKS, max(1, size * 16 // BLOCK_BITS + 1)))
        self.data = np.zeros((self.blocks, BLOCK_BITS // 8), np.uint8)

    def add(self, key: str) -> None:
        block, mask = _probes(key, self.blocks)
        self.data[block] |= np.frombuffer(mask.to_bytes(BLOCK_BITS // 8, "little"), np.uint8)

    def __contains__(self, key: str) -> bool:
        block, mask = _probes(key, self.blocks)
        return int.from_bytes(self.data[block].tobytes(), "little") & mask == mask


def _candidates(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every entry that could cover the URL, the host's shorter suffixes first."""
    if not host:
        return
    starts = [path[:n] for n in lengths if n <= len(path)]
    dot = len(host)
    while dot >= 0:
        dot = host.rfind(".", 0, dot) if dot else -1
        for start in starts:
            yield host[dot + 1 :] + start


def _build_filter(entries: DataFrame, size: int) -> BlockedBloomFilter:
    """Tasks fill filters of the same size, which are united as they arrive."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = BlockedBloomFilter(size)
        for b in batches:
            for key in b.column(0).to_pylist():
                part.add(key)
        yield pa.RecordBatch.from_pydict({"bits": [part.data.tobytes()]})

    bloom = BlockedBloomFilter(size)
    for r in entries.coalesce(16).mapInArrow(fill, "bits binary").toLocalIterator():
        bloom.data |= np.frombuffer(r.bits, np.uint8).reshape(bloom.data.shape)
    return bloom


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (host and path; null if
    none) and the ``verdict``. ``rules`` has the columns host, path and verdict.
    Columns of those names in ``pages`` are replaced."""
    spark = pages.sparkSession
    entries = rules.where("host is not null and path is not null").groupBy(F.concat("host", "path").alias("__entry")).agg(F.max("verdict").alias("__verdict"))
    bloom = _build_filter(entries.select("__entry"), entries.count())
    lengths = sorted(r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().toLocalIterator())
    shared = spark.sparkContext.broadcast((bloom, lengths))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.withColumns({"__host": host_of(F.col(f"`{url}`")), "__path": path_of(F.col(f"`{url}`"))}).select(
        *[F.col(f"`{c}`") for c in kept], F.col("__host").alias("host"), F.col("__path").alias("path")
    )

    @F.pandas_udf("array<string>")
    def possible_rules(host: pd.Series, path: pd.Series) -> pd.Series:
        bloom, lengths = shared.value
        return pd.Series([[c for c in _candidates(h, p, lengths) if c in bloom] for h, p in zip(host, path)], dtype=object)

    tested = parsed.withColumn("__possible", possible_rules("host", "path"))
    clear = tested.where(F.size("__possible") == 0).drop("__possible").withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    row = [F.col(f"`{c}`") for c in parsed.columns]
    possible = tested.where(F.size("__possible") > 0).select(F.struct(*row).alias("__row"), "__possible", F.monotonically_increasing_id().alias("__id"))
    possible = possible.select("__row", "__id", F.explode("__possible").alias("__entry"))
    hits = possible.join(entries, "__entry", "left")
    best = F.when(F.col("__verdict").isNotNull(), F.struct(F.length("__entry"), "__entry", "__verdict"))
    decided = hits.groupBy("__id").agg(F.first("__row").alias("__row"), F.max(best).alias("__best"))
    decided = decided.select("__row.*", F.col("__best.__entry").alias("rule"), F.coalesce("__best.__verdict", F.lit(default)).alias("verdict"))
    return clear.unionByName(decided)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the standing rules on every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
