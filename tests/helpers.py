"""Shared test helpers: table folders, a DuckDB reference runner and result comparison."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROJECT_TABLES = ("event_messages", "raw_events", "locations", "departments")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_dir(name: str) -> str:
    """A folder of test tables, e.g. ``sf0.001`` or ``odd``, under $TEST_DATA_DIR."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def assert_same_rows(expected: list[tuple], actual: list[tuple], context: str = "") -> None:
    e, a = collections.Counter(expected), collections.Counter(actual)
    if e != a:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{context}: {len(expected)} expected rows, {len(actual)} actual; "
            f"missing {missing}; unexpected {extra}"
        )
