"""Runs a job and the SQL statement of its result (DuckDB over the same tables) and
compares the two results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same(df, con, sql):
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
