"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("play_by_play", "game_schedule", "nextgen_stats", "stadium_venues", "franchise_homes")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else f"{v:.3f}"
        key.append((v is None, str(v)))
    return tuple(key)


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, rows=None):
    """Rows of ``df`` (or the given rows) equal the oracle's, in any order."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != oracle {cols}"
    got = normalised(df.collect() if rows is None else rows)
    want = normalised(expected)
    assert len(got) == len(want), f"{len(got)} rows != oracle {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(a, b) for a, b in zip(g, w)), f"{g} != {w}"
