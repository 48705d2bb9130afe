"""Comparison of a job's DataFrame with DuckDB SQL over the same export tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ("typedefs", "hits", "dumps", "entity_events", "target_tags", "target_comments")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def spark_rows(df, cols: list[str]) -> Counter:
    rows = df.select(*cols).collect()
    return Counter(tuple(_norm(r[c].asDict() if hasattr(r[c], "asDict") else r[c]) for c in cols) for r in rows)
