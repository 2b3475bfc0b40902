"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("captures", "searches", "job_posts")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the rows match as multisets; otherwise a short report."""
    cols, rows = duck_rows(data_dir, sql)
    got = Counter(tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect())
    want = Counter(tuple(norm(x) for x in r) for r in rows)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
