"""The raw event table: an append-only Parquet table partitioned by calendar parts.

Partition depth is a parameter: ``day`` (year/month/day folders) by default,
``hour`` for very high volume, ``month`` for long, thin histories. Below them lie
``batch`` folders, one for each load, so that streaming ingest, backfills and
repairs can add to the same table: Spark reads no table whose folders differ in
depth. Reads by period are expressed on the partition columns, so they prune folders on a
partitioned table and push row-group filters down on a flat file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.sources.tables import read_raw

RAW_PARTITION_DEPTHS = {
    "month": ["year", "month"],
    "day": ["year", "month", "day"],
    "hour": ["year", "month", "day", "hour"],
}

#: Batch number of rows stored by a backfill; streams count from 0, repairs below this.
BACKFILL = -1


def write_raw(
    df: DataFrame,
    path: str,
    depth: str = "day",
    mode: str = "append",
    cluster: bool = False,
) -> None:
    """Store raw rows partitioned by calendar parts.

    With ``cluster`` the rows are first range-partitioned by calendar key and
    event id: each task then writes few partition folders, and a hot day is
    split over several tasks instead of landing in one.
    """
    parts = RAW_PARTITION_DEPTHS[depth]
    out = df.select(*schemas.RAW_COLUMNS)
    if cluster:
        out = out.repartitionByRange(*parts, "event_id")
    out.withColumn("batch", F.lit(BACKFILL).cast("long")).write.mode(mode).partitionBy(*parts, "batch").parquet(path)


def _month_starts(first: dt.date, last: dt.date):
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        yield y, m
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def stored_days_predicate(first: dt.date, last: dt.date) -> Column:
    """Stored (year, month, day) within [first, last] as calendar dates.

    Written as one (year, month, day-range) term per month so the filter
    prunes partitions and pushes down to Parquet.
    """
    cond = F.lit(False)
    for y, m in _month_starts(first, last):
        lo = first.day if (y, m) == (first.year, first.month) else 1
        hi = last.day if (y, m) == (last.year, last.month) else 31
        cond = cond | (
            (F.col("year") == y) & (F.col("month") == m) & F.col("day").between(lo, hi)
        )
    return cond


def among_days(days: list[tuple[int, int, int]]) -> Column:
    """Stored (year, month, day) among ``days``, as one term for each month so that partitions are pruned."""
    by_month: dict[tuple[int, int], list[int]] = {}
    for year, month, day in sorted(days):
        by_month.setdefault((year, month), []).append(day)
    cond = F.lit(False)
    for (year, month), own in by_month.items():
        cond = cond | ((F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(own))
    return cond


def read_raw_by_days(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Raw rows whose stored calendar date lies in [first, last], all 17 columns."""
    return read_raw(spark, path).filter(stored_days_predicate(first, last))
