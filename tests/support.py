"""Helpers: run a DuckDB oracle over the same tables and compare results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np

SQL_DIR = Path(__file__).resolve().parent.parent / "inkwell" / "plans" / "sql"
TABLES = ["drawings", "bitmap_listing", "training_runs", "batch_log", "val_logits", "score_requests",
          "linear_models"]


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return ("nan",) if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_sort_key(x) for x in v))
    if v is None:
        return ("0",)
    return (type(v).__name__, v)


def _close(a, b, rel, abs_tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[dict], expected: list[dict], columns: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Multiset equality of rows, floats compared with a tolerance."""
    cols = columns or list(expected[0].keys() if expected else (actual[0].keys() if actual else []))
    a = sorted((tuple(_norm(r[c]) for c in cols) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(r[c]) for c in cols) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel, abs_tol), f"row differs:\n  actual   {str(x)[:400]}\n  expected {str(y)[:400]}"
