"""Order-insensitive comparison of Spark results with expected rows."""

import datetime as dt
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def duckdb_rows(folder, sql, tables):
    import os
    con = duckdb.connect()
    for name in tables:
        if not os.path.exists(f"{folder}/{name}.parquet"):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, Counter(norm(tuple(r)) for r in result.fetchall())


def assert_same(actual: Counter, expected: Counter, limit=5):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:limit]}\n"
        f"extra {sum(extra.values())}: {list(extra)[:limit]}")
