"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ("news_batches", "headline_responses", "macro_daily", "sentiment_lexicon", "interactions",
          "feedback", "dashboard_feedback", "risk_rows")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, bool):
        return v
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def _k(x):
    if isinstance(x, float):
        return (False, "f", f"{x:.4f}")
    if isinstance(x, tuple):
        return (False, "t", tuple(_k(y) for y in x))
    return (x is None, str(type(x)), str(x))


def _key(row):
    return tuple(_k(x) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows, want {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
