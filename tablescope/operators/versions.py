"""Change feeds: keep the latest version of every key.

``latest_versions`` is one grouped aggregation: per key, the maximum of
``struct(version, row)``. The maximum is associative and commutative, so the
merge of any split of the input into batches, in any order, and the merge of
an input with itself, all give the same table; map-side partial aggregation
keeps a key with many versions from meeting in one task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import col


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties broken by the row
    itself, so equal copies collapse and the choice never depends on order)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(col(version).alias("_v"), F.struct(*[col(c) for c in rest]).alias("_r"))
    g = df.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("_m"))
    cols = {k: col(k) for k in keys}
    cols[version] = F.col("_m._v").alias(version)
    for c in rest:
        cols[c] = F.col("_m._r").getField(c).alias(c)
    return g.select(*[cols[c] for c in df.columns])


def _snapshot_dirs(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(hconf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(name.split("=", 1)[1]), st.getPath().toString()))
    return sorted(out)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed snapshot of a table kept by ``upsert_latest``, or None."""
    snaps = _snapshot_dirs(spark, table_dir)
    return spark.read.parquet(snaps[-1][1]) if snaps else None


def upsert_latest(spark: SparkSession, updates: DataFrame, table_dir: str, keys: Sequence[str], version: str) -> DataFrame:
    """Merge ``updates`` into the table at ``table_dir`` keeping the latest version per key.

    The merged table is written as a new snapshot folder; a snapshot counts only
    once its ``_SUCCESS`` marker exists, so a job lost mid-write leaves the
    previous snapshot current and the merge can simply run again. An older
    version never replaces a newer one, and rerunning a merge changes nothing.
    """
    current = read_current(spark, table_dir)
    merged_input = updates if current is None else current.select(*updates.columns).unionByName(updates)
    merged = latest_versions(merged_input, keys, version)
    snaps = _snapshot_dirs(spark, table_dir)
    nxt = (snaps[-1][0] + 1) if snaps else 0
    target = f"{table_dir.rstrip('/')}/snapshot={nxt:08d}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
