"""Compare a Spark job's result with a SQL statement of it run in DuckDB.

Rows are compared as multisets: both sides are normalised (arrays to tuples,
structs to tuples, time stamps to naive UTC) and sorted, and floating-point
values are compared with a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "is_integer") or isinstance(v, int):
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _sort_key(v):
    if v is None:
        return (0,)
    if isinstance(v, tuple):
        return (1, tuple(_sort_key(x) for x in v))
    if isinstance(v, float):
        return (2, 0.0 if math.isnan(v) else round(v, 4), math.isnan(v))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, (int,)):
        return (2, float(v), False)
    return (4, str(v))


def _same(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, float) and math.isnan(a) or isinstance(b, float) and math.isnan(b):
            return isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def differences(spark_rows, duck_rows, rel: float = 1e-6, show: int = 3) -> list[str]:
    """Human-readable differences between two row multisets; empty when equal."""
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_sort_key)
    right = sorted((_norm(tuple(r)) for r in duck_rows), key=_sort_key)
    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if not _same(a, b, rel):
            out.append(f"{str(a)[:300]} != {str(b)[:300]}")
            if len(out) >= show:
                break
    return out


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark DataFrame ``df`` and the SQL result, by columns in order."""
    res = con.sql(sql)
    problems = []
    if [c.lower() for c in res.columns] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {df.columns} != {res.columns}")
    return problems + differences(df.collect(), res.fetchall(), rel)
