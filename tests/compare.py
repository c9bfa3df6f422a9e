"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("o", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("", None)
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            v = round(v, 6) if math.isfinite(v) else v
        out.append((kind, "" if v is None else repr(v)))
    return out


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
