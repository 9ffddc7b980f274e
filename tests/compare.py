"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("order_log", "book_snapshots", "depth_polls", "harvested_depth", "instruments", "output_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, digits=7):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item(), digits)
        if isinstance(v, np.ndarray):
            return tuple(_norm(x, digits) for x in v.tolist())
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, columns):
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=_key)


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]
    return sorted(out, key=_key)


def assert_same(got, exp, columns, limit=5):
    if got == exp:
        return
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:limit]
    only_e = [r for r in exp if r not in gs][:limit]
    raise AssertionError(
        f"rows differ: spark={len(got)} duckdb={len(exp)} columns={columns}\n"
        f"only in spark: {only_g}\nonly in duckdb: {only_e}")
