"""Stored count views: Parquet tables keyed by calendar key and location.

Each view is partitioned by its calendar key down to the month. Writes are
upserts: rows whose key is recomputed are replaced and all other stored
rows are kept. Parquet cannot replace single rows, so an upsert rewrites the
touched partitions: the stored rows of those partitions that the fresh rows
do not replace are merged with the fresh rows, staged, and swapped in with
a dynamic partition overwrite. Counts are absolute, so repeating an upsert
changes nothing. One writer per view is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.storage import path_exists, remove_own


def view_columns(grain: str) -> list[str]:
    return [f.name for f in schemas.view_schema(grain).fields]


def read_view(spark: SparkSession, path: str, grain: str) -> DataFrame:
    """The stored view; empty when nothing has been stored yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.view_schema(grain))
    return spark.read.schema(schemas.view_schema(grain)).parquet(path).select(*view_columns(grain))


def replace_view(spark: SparkSession, path: str, rows: DataFrame, grain: str) -> None:
    """Replace the whole stored view with ``rows``."""
    rows.select(*view_columns(grain)).write.mode("overwrite").partitionBy(
        *schemas.GRAIN_PARTITIONS[grain]
    ).parquet(path)


def merge_rows(stored: DataFrame, fresh: DataFrame, grain: str) -> DataFrame:
    """Stored rows of the partitions ``fresh`` touches, with fresh rows replacing equal keys.

    Keys compare exactly and NULL-safely.
    """
    keys = schemas.GRAIN_KEYS[grain]
    parts = schemas.GRAIN_PARTITIONS[grain]
    cols = view_columns(grain)
    touched = fresh.select(*parts).distinct()
    in_touched = stored.join(touched, parts, "left_semi")
    s, f = in_touched.alias("s"), fresh.alias("f")
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    kept = s.join(f, cond, "left_anti").select(*[F.col(f"s.{c}").alias(c) for c in cols])
    return kept.unionByName(fresh.select(*cols))


def upsert_view(spark: SparkSession, path: str, fresh: DataFrame, grain: str) -> None:
    """Upsert ``fresh`` rows into the stored view at ``path``."""
    parts = schemas.GRAIN_PARTITIONS[grain]
    cols = view_columns(grain)
    fresh = fresh.select(*cols)
    exists = path_exists(spark, path)
    if exists and fresh.isEmpty():
        return  # nothing to replace: every stored row is kept as it is
    if not exists:
        replace_view(spark, path, fresh, grain)
        return
    merged = merge_rows(read_view(spark, path, grain), fresh, grain)
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy(*parts).parquet(staging)
    (
        spark.read.schema(schemas.view_schema(grain))
        .parquet(staging)
        .select(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
    remove_own(spark, staging)


def _months_between(first: tuple[int, int], last: tuple[int, int]):
    y, m = first
    while (y, m) <= last:
        yield y, m
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def read_hour_view_period(
    spark: SparkSession,
    path: str,
    start: dt.datetime,
    end: dt.datetime,
    locations: list[str] | None = None,
) -> DataFrame:
    """Stored hourly rows with (year, month, day, hour) in [start, end) and listed locations.

    Only the month partitions the period covers are read; locations match
    exactly (case and spaces count).
    """
    last_hour = end - dt.timedelta(hours=1)
    month_filter = F.lit(False)
    for y, m in _months_between((start.year, start.month), (last_hour.year, last_hour.month)):
        month_filter = month_filter | ((F.col("year") == y) & (F.col("month") == m))
    key = (
        F.col("year").cast("long") * 1_000_000
        + F.col("month") * 10_000
        + F.col("day") * 100
        + F.col("hour")
    )

    def packed(t: dt.datetime) -> int:
        return t.year * 1_000_000 + t.month * 10_000 + t.day * 100 + t.hour

    df = read_view(spark, path, "hour").filter(month_filter)
    df = df.filter((key >= packed(start)) & (key < packed(end)))
    if locations is not None:
        df = df.filter(F.col("location").isin(list(locations)))
    return df
