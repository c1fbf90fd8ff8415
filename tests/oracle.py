"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(folder: str, sql: str):
    return [tuple(_norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    if ordered:
        assert got == want, (got[:5], want[:5])
        return
    cg, cw = Counter(got), Counter(want)
    missing = cw - cg
    extra = cg - cw
    assert not missing and not extra, (
        f"{len(got)} vs {len(want)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
