"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["papers", "labeled_pairs", "candidate_pairs", "pair_lines", "paper_feed",
          "citation_events", "stop_words"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_duck(con, sql, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, places=6):
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    a = rows_of_spark(df, places)
    b = rows_of_duck(con, sql, places)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} only in SQL, e.g. {list(only_b)[:3]}")
