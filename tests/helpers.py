"""Comparison helpers for query results."""

from __future__ import annotations

import math

import duckdb


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", None if math.isnan(v) else round(v, 4)))
        elif isinstance(v, (list, tuple)):
            out.append(("l", repr(v)))
        else:
            out.append(("v", repr(v)))
    return repr(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(left: list, right: list) -> tuple[bool, str]:
    """Compare two row multisets, floats with a relative tolerance."""
    a = sorted((tuple(r) for r in left), key=_sort_key)
    b = sorted((tuple(r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, ""


TABLES = ["invoice_lines", "score_requests", "scoring_records", "holdout_scores", "model_runs"]


def duckdb_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def spark_rows(df) -> list:
    out = []
    for r in df.collect():
        out.append(tuple(list(v) if isinstance(v, list) else v for v in r))
    return out


def duck_norm(rows: list) -> list:
    return [tuple(list(v) if isinstance(v, (list, tuple)) else v for v in r) for r in rows]
