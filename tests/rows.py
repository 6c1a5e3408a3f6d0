"""Comparing query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("sensor_readings", "speed_limits", "sensors", "reading_lines", "export_requests")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else float(f"{f:.10g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalised(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df, columns):
    return normalised(tuple(r[c] for c in columns) for r in df.collect())


def duck_rows(sql: str, data_dir: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return normalised(tuple(dict(zip(names, r))[c] for c in columns) for r in rel.fetchall())


def assert_same(left, right, label=""):
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"{label}: first difference {a} != {b}"
