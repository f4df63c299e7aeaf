"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _last_digit_tie(a: float, b: float) -> bool:
    """Values rounded to d decimals that differ by one unit in the last decimal (rounding ties)."""
    for d in range(0, 7):
        unit = 10.0 ** -d
        if abs(round(a, d) - a) < 1e-9 and abs(round(b, d) - b) < 1e-9 and math.isclose(abs(a - b), unit, rel_tol=1e-6):
            return True
    return False


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_) or _last_digit_tie(float(a), float(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (date, datetime)) and isinstance(b, (date, datetime)):
        return a == b
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False) -> None:
    """Row count, column count and every value agree (floats within tolerance)."""
    got = spark_rows(df)
    want = sql_rows(con, sql)
    names = df.columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got:
        assert len(got[0]) == len(want[0]), f"columns {names} vs {len(want[0])} in SQL"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        for name, a, b in zip(names, g, w):
            assert _close(a, b, rel, abs_), f"{name}: {a!r} != {b!r}\n spark row {g}\n sql row   {w}"
