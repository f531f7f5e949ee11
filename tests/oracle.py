"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False, digits: int = 9) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    s = [norm(r, digits) for r in srows]
    d = [norm(r, digits) for r in drows]
    if ordered:
        assert s == d
    else:
        cs, cd = Counter(s), Counter(d)
        only_s = list((cs - cd).items())[:5]
        only_d = list((cd - cs).items())[:5]
        assert cs == cd, f"rows differ: spark-only {only_s} duckdb-only {only_d} ({len(s)} vs {len(d)} rows)"
    return len(s)
