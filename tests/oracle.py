"""Compare a Spark result with reference SQL run on DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "loan_ledger",
    "ledger_restatements",
    "feature_clickstream",
    "feature_attributes",
    "feature_financials",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, sql: str, tables_dir: str, digits: int = 9) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (doubles to ``digits`` places)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalized(got, digits), normalized(expected, digits)
    if a == b:
        return True, f"{len(got)} rows match"
    extra = list((a - b).elements())[:3]
    missing = list((b - a).elements())[:3]
    return False, (
        f"spark {len(got)} rows, sql {len(expected)} rows; only in spark {extra}; only in sql {missing}"
    )
