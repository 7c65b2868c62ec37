"""Compare a Spark result with a reference SQL statement run by DuckDB over
the same Parquet tables, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["securities", "asset_classes", "security_classifications", "class_crosswalk",
          "strategy_crosswalk", "test_results", "securities_resent"]


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(sf_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, list):
        return ",".join(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def duck_rows(sf_dir: str, sql: str):
    con = duck(sf_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def assert_same(df, sf_dir: str, sql: str):
    cols, expected = duck_rows(sf_dir, sql)
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    a, b = rows(got), rows(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: {sum((a-b).values())} extra, {sum((b-a).values())} missing\n"
                             f"extra: {extra}\nmissing: {missing}")
