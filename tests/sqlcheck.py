"""Compare a Spark result with a DuckDB statement over the same Parquet
tables, as multisets of rows with numbers compared to 1e-6."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("ledger", "month_calendar", "product_catalog", "waterfall_input")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def assert_same_rows(spark_df, con, sql: str) -> None:
    columns = spark_df.columns
    rel = con.sql(sql)
    assert sorted(columns) == sorted(rel.columns)
    idx = [rel.columns.index(c) for c in columns]
    want = Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())
    got = Counter(tuple(norm(r[c]) for c in columns) for r in spark_df.collect())
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"extra {list(extra.items())[:3]} missing {list(missing.items())[:3]}")
