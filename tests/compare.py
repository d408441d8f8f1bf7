"""Helpers to compare a Spark result with the same query in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("event_records", "property_changes", "category_edges")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):  # a struct or a map; the order of entries means nothing
        return tuple(sorted((k, str(_norm(x))) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(values, columns, skip=()):
    keep = [i for i, c in enumerate(columns) if c not in skip]
    return sorted((tuple(_norm(r[i]) for i in keep) for r in values), key=_key)


def spark_rows(df, skip=()):
    return rows_of(df.collect(), df.columns, skip)


def duck_rows(con, sql, skip=()):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall(), cols, skip)


def assert_same(spark_df, con, sql, skip=("ingestion_time",)):
    cols, expected = duck_rows(con, sql, skip)
    assert [c for c in spark_df.columns if c not in skip] == [c for c in cols if c not in skip]
    got = spark_rows(spark_df, skip)
    assert len(got) == len(expected)
    diffs = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diffs, diffs[:5]
