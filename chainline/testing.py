"""Compare a job's DataFrame with reference SQL run by DuckDB over the same tables.

Rows are compared as multisets: both sides are normalised (timestamps to naive
UTC, NaN and -0.0 made comparable, arrays to tuples), sorted, and matched
value by value with a relative tolerance for floating point, since sums in a
different order differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame

TABLES = (
    "option_quotes", "chain_payloads", "market_sessions", "moment_totals",
    "paper_picks", "model_scores", "score_history", "labeled_anchors", "model_versions",
)


def duckdb_connection(root: str):
    """An in-memory DuckDB with every stored table of ``root`` as a view (those that exist)."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if hasattr(v, "asDict"):  # a struct: Row is a tuple, so test it first
        return tuple((k, _norm(x)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _sort_key(v):
    """A total order over normalised values (None first, floats coarsened)."""
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, bool):
        return (2, v)
    if isinstance(v, int):
        return (1, float(f"{float(v):.6g}"))
    if isinstance(v, tuple):
        return (3, tuple(_sort_key(x) for x in v))
    return (4, str(v))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def normalise(rows: Iterable) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(v) for v in r))


def compare_rows(got: list[tuple], want: list[tuple], rel: float = 1e-6,
                 abs_tol: float = 1e-9) -> list[str]:
    """Differences between two normalised, sorted row lists (empty when equal)."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for i, (a, b) in enumerate(zip(got, want)):
        if not _close(a, b, rel, abs_tol):
            problems.append(f"row {i}: {a!r} != {b!r}")
            if len(problems) > 5:
                break
    return problems


def compare_with_sql(df: DataFrame, sql: str, con, rel: float = 1e-6) -> list[str]:
    """Run ``sql`` on ``con`` and compare its rows with ``df``'s, column by position."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = normalise(res.fetchall())
    if list(df.columns) != names:
        df = df.select(*names)
    got = normalise(df.collect())
    return compare_rows(got, want, rel)
