"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("movie_records", "fetch_requests", "movie_responses", "credit_responses", "saved_searches")


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    """Plain Python value: rows and structs as dicts, floats rounded for sorting."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, dict):
        return (3, tuple((k, _key(x)) for k, x in sorted(v.items())))
    if isinstance(v, list):
        return (4, tuple(_key(x) for x in v))
    return (5, repr(v))


def same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[list]]:
    rows = df.collect()
    return df.columns, [[norm(x) for x in r] for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[list]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [[norm(x) for x in r] for r in cur.fetchall()]


def assert_same_rows(got, expected, ordered: bool = False, rel: float = 1e-9):
    gcols, grows = got
    ecols, erows = expected
    assert gcols == ecols, f"columns differ: {gcols} != {ecols}"
    assert len(grows) == len(erows), f"row counts differ: {len(grows)} != {len(erows)}"
    if not ordered:
        grows = sorted(grows, key=lambda r: tuple(_key(x) for x in r))
        erows = sorted(erows, key=lambda r: tuple(_key(x) for x in r))
    for i, (g, e) in enumerate(zip(grows, erows)):
        assert same(g, e, rel), f"row {i} differs:\n  got      {str(g)[:600]}\n  expected {str(e)[:600]}"
