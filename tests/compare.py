"""Helpers to compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from citylake.sources.raw import RAW_TABLES


def duckdb_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y))
    return x == y


def diff(spark_rows, ref_rows, digits: int = 9, rel: float = 1e-7) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the reference result. Floats are
    compared to ``digits`` significant digits, and leftover rows are then paired when
    every float differs by at most ``rel`` (sums in another order)."""
    a, b = normalize(spark_rows, digits), normalize(ref_rows, digits)
    extra, missing = a - b, b - a
    for row in list(extra):
        for other in list(missing):
            if missing[other] and len(row) == len(other) and all(
                _close(x, y, rel) for x, y in zip(row, other)
            ):
                n = min(extra[row], missing[other])
                extra[row] -= n
                missing[other] -= n
                if not extra[row]:
                    break
    return +extra, +missing


def reference_rows(con: duckdb.DuckDBPyConnection, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
