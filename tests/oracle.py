"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["topic_records", "outbox", "consumer_commits", "text_files", "counter_ops",
          "topic_config"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(folder, sql):
    con = duck(folder)
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, folder, sql):
    got = Counter(rows_of_spark(df))
    want = Counter(rows_of_sql(folder, sql))
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"missing {missing}; extra {extra}")
