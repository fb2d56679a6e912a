"""Helpers: run reference SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("case_panel", "country_continent", "counter_feed", "topic_messages")


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) for c in columns]
    return [tuple(row[i] for i in picked) for row in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both multisets match (doubles within ``rel``), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"rows differ: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return f"rows differ: {x} vs {y}"
            elif u != v:
                return f"rows differ: {x} vs {y}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
