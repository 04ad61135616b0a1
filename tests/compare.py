"""Comparison of a Spark result with rows computed by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "game_docs",
    "game_docs_old",
    "game_docs_new",
    "game_export",
    "rating_histograms",
    "histogram_wide",
    "game_json",
    "credit_names",
    "user_ratings_late",
    "designer_links",
    "publisher_links",
    "designer_flags",
    "publisher_flags",
    "user_ratings",
    "run_log",
]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):  # a struct, which DuckDB returns as a dictionary
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "is_finite") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, columns: list[str] | None = None):
    cols, expected = duck_rows(source_dir, sql)
    got_rows = spark_df.collect()
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e), f"row differs:\n spark  {g}\n duckdb {e}"
