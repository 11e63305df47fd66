"""Compare a Spark result with a DuckDB query over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["messages", "poll_log", "click_events", "click_attributes", "purchases", "schema_versions",
          "lake_rows", "object_listing", "legacy_rows", "collection_docs"]


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def canonical(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, tables_dir, sql):
    names, expected = duckdb_rows(tables_dir, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(expected)
    assert len(got) == len(want)
    assert got == want
