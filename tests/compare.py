"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every table of a source folder
    registered as a view under its own name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_equal(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats with a relative tolerance."""
    s = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    d = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for i, (a, b) in enumerate(zip(s, d)):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y):
                return False, f"row {i} column {c}: spark {x!r} duckdb {y!r}\n spark {a}\n duck  {b}"
    return True, ""


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if [c.lower() for c in duck_cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: spark {spark_df.columns} duckdb {duck_cols}"
    return rows_equal(spark_rows, duck_rows, spark_df.columns)
