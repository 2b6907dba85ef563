"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("movies", "text_lines", "job_runs", "scheduled_runs", "digit_images")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def sql_rows(con, sql, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b, rel=1e-9):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and (isinstance(a, float) or isinstance(b, float)):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql, ordered=False, digits=6):
    got = rows_of(spark_df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if ordered:
        for g, w in zip(got, want):
            assert close(g, w), f"{g} != {w}"
        return
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return

    def key(row):
        return tuple((x is None, type(x).__name__,
                      str(round(x, digits)) if isinstance(x, float) else str(x)) for x in row)

    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert close(g, w), f"{g} != {w}"
