"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("schools", "students", "attendance", "assessments", "student_updates", "upload_lines")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_df, con, sql, limit=5):
    """Empty list when equal, else a few differing rows."""
    got, want = spark_rows(spark_df), duck_rows(con, sql)
    if len(got) == len(want) and all(
            len(g) == len(w) and all(close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)):
        return []
    gs, ws = set(map(repr, got)), set(map(repr, want))
    return [f"rows spark={len(got)} duckdb={len(want)}",
            *[f"only spark: {r}" for r in sorted(gs - ws)[:limit]],
            *[f"only duckdb: {r}" for r in sorted(ws - gs)[:limit]]]
