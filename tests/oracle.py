"""Compare a Spark result with DuckDB running the query's reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

TABLES = ["client_records", "instruments", "bank_movements", "trades", "rate_feed",
          "supplier_snapshots", "product_snapshots", "product_edits"]


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, source_dir: str, sql: str) -> list[str]:
    """Problems found (empty when the Spark rows equal the SQL rows as a bag, columns included)."""
    cols, expected = duckdb_rows(source_dir, sql)
    got = df.collect()
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    a, b = bag(got), bag(expected)
    if a != b:
        extra, missing = a - b, b - a
        problems.append(f"{len(got)} vs {len(expected)} rows; "
                        f"extra {list(extra.items())[:2]}; missing {list(missing.items())[:2]}")
    return problems
