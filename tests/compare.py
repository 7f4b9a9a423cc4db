"""Helpers comparing a Spark job's result with a DuckDB reference query.

Both sides are fetched as plain Python rows, so SQL nulls stay None and NaN stays
NaN; doubles compare with a relative tolerance because sums run in other orders.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["vector_lines", "topic_lines", "epoch_losses", "run_logs", "weight_snapshots", "sweep_grid"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) and not isinstance(v, bool)
                 else (2, str(v)) for v in row)


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (str, bool)) or isinstance(b, (str, bool)):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, sql: str, folder: str, key_columns: list[str] | None = None) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_cols, want_rows = duckdb_rows(sql, folder)
    if list(cols) != list(want_cols):
        return [f"columns differ: {list(cols)} vs {list(want_cols)}"]
    want = [tuple(_norm(v) for v in r) for r in want_rows]
    if len(got) != len(want):
        return [f"row counts differ: spark {len(got)} vs sql {len(want)}"]
    keys = [cols.index(k) for k in (key_columns or cols)]
    got.sort(key=lambda r: _key([r[i] for i in keys]))
    want.sort(key=lambda r: _key([r[i] for i in keys]))
    problems = []
    for x, y in zip(got, want):
        if not close(x, y):
            problems.append(f"row differs: spark {x} vs sql {y}")
            if len(problems) > 5:
                break
    return problems
