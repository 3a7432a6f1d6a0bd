"""Shared test helpers: data folders, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("influencers", "posting_history", "fb_pages", "fb_posts", "fb_post_languages")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> list:
    out = [tuple(_norm(x, places) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(sql: str, data: str) -> list:
    con = duck(data)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


# Spark type names and the DuckDB types that hold the same values.
SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
    "array<double>": "DOUBLE[]",
}


def duck_result(sql: str, data: str) -> tuple[list[str], list, list[str]]:
    con = duck(data)
    try:
        rel = con.sql(sql)
        types = [str(t) for t in rel.types]
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall(), types
    finally:
        con.close()


def assert_same_rows(df, sql: str, data: str, places: int = 6):
    names, rows, types = duck_result(sql, data)
    assert df.columns == names, f"columns {df.columns} != {names}"
    spark_types = [SPARK_TO_DUCK.get(f.dataType.simpleString()) for f in df.schema.fields]
    assert spark_types == types, f"types {spark_types} != {types}"
    got = normalise(spark_rows(df), places)
    want = normalise(rows, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
