"""Serving and checking the hourly view: batch rows, live rows and how they compare."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.functions import calendar

from clickhaven.operators.counts import LOCATION_COUNTS_HOUR_SQL
from clickhaven.operators.ingest import LIVE_HOUR_VIEW_SQL

HOUR_KEYS = ["year", "month", "day", "hour", "location"]

SERVING_HOUR_VIEW_SQL = f"""
SELECT year, month, day, hour, location, count, 'batch' AS source
FROM ({LOCATION_COUNTS_HOUR_SQL}) b
WHERE (year, month, day, hour) < (2025, 1, 1, 0)
UNION ALL
SELECT year, month, day, hour, location, count, 'live' AS source
FROM ({LIVE_HOUR_VIEW_SQL}) l
WHERE (year, month, day, hour) >= (2025, 1, 1, 0)
"""

HOUR_COUNT_RECONCILE_SQL = f"""
SELECT year, month, day, hour, location,
       coalesce(b.count, 0)::BIGINT AS batch_count, coalesce(l.count, 0)::BIGINT AS live_count
FROM ({LOCATION_COUNTS_HOUR_SQL}) b
FULL OUTER JOIN ({LIVE_HOUR_VIEW_SQL}) l USING (year, month, day, hour, location)
WHERE coalesce(b.count, 0) <> coalesce(l.count, 0)
"""

def _before(cutoff: dt.datetime):
    return calendar.tuple_before(
        [F.col("year"), F.col("month"), F.col("day"), F.col("hour")],
        [cutoff.year, cutoff.month, cutoff.day, cutoff.hour],
    )


def serving_hour_view(batch_hourly: DataFrame, live_hourly: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Batch rows before the cutoff hour and live rows from it on; counts are never added."""
    before = _before(cutoff)
    batch = batch_hourly.filter(before).select(*HOUR_KEYS, "count", F.lit("batch").alias("source"))
    live = live_hourly.filter(~before).select(*HOUR_KEYS, "count", F.lit("live").alias("source"))
    return batch.unionByName(live)


def reconcile_hourly(batch_rows: DataFrame, live_rows: DataFrame) -> DataFrame:
    """Hour keys whose batch and live counts differ, a missing side counting 0.

    Both inputs carry the hour keys and ``count`` (1 for a raw row). They are
    tagged and summed in one aggregation, which pre-aggregates per task, so
    no join of two views is needed.
    """
    tagged = batch_rows.select(
        *HOUR_KEYS, F.col("count").cast("long").alias("b"), F.lit(0).cast("long").alias("l")
    ).unionByName(
        live_rows.select(*HOUR_KEYS, F.lit(0).cast("long").alias("b"), F.col("count").cast("long").alias("l"))
    )
    sums = tagged.groupBy(*HOUR_KEYS).agg(F.sum("b").alias("batch_count"), F.sum("l").alias("live_count"))
    return sums.filter(F.col("batch_count") != F.col("live_count"))


def both_sides(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Counts of every grain's keys in the batch views and in the live view, 0 where a side has none, and their sum."""
    keys = ["grain", "year", "month", "day", "hour", "location"]
    none = F.lit(0).cast("long")
    sides = batch.select(*keys, F.col("count").alias("batch_count"), none.alias("live_count")).unionByName(
        live.select(*keys, none.alias("batch_count"), F.col("count").alias("live_count"))
    )
    summed = sides.groupBy(*keys).agg(F.sum("batch_count").alias("batch_count"), F.sum("live_count").alias("live_count"))
    return summed.withColumn("count", F.col("batch_count") + F.col("live_count"))
