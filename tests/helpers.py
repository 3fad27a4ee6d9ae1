"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ["assets", "readings", "users", "work_orders", "permits", "lockouts", "status_history", "commands", "request_log"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return (v if v.tzinfo else v.replace(tzinfo=timezone.utc)).astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def spark_rows(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same_rows(got, want, key_len: int, tol: float = 1e-9):
    """Rows match as sets keyed by their first ``key_len`` values, floats within ``tol``."""
    def keyed(rows):
        out = {}
        for r in rows:
            k = r[:key_len]
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    g, w = keyed(got), keyed(want)
    missing = sorted(set(w) - set(g), key=str)[:5]
    extra = sorted(set(g) - set(w), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = [(k, g[k], w[k]) for k in w if not all(_close(a, b, tol) for a, b in zip(g[k], w[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def partial_rows(spark, schema, rows):
    """Made-up rows given by some of their columns; the rest are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
