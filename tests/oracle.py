"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same(spark_rows, sql_rows, tol=1e-6):
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}\n{a[:5]}\n{b[:5]}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)
