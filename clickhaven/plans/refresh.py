"""Batch view refresh: the four count views from the raw history, stored by key.

The raw table is scanned once: rows are counted per hour and location
(partial and final hash aggregation), that small hourly result is
materialised, and the day, month and year views are rolled up from it.
Each view is then upserted into its stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import ids
from clickhaven.operators import counts
from clickhaven.sources import views
from clickhaven.sources.raw_table import among_days, stored_days_predicate
from clickhaven.storage import checkpointed

INCREMENTAL_VIEW_REFRESH_SQL = """
WITH r AS (
  SELECT * FROM raw_events
  WHERE make_date(year, month, day) BETWEEN DATE '2024-11-25' AND DATE '2024-12-02'
), hk AS (SELECT DISTINCT year, month, location FROM r),
yk AS (SELECT DISTINCT year, location FROM r)
SELECT 'hour' AS grain, year, month, day, hour, location, count(*)::BIGINT AS count
FROM r GROUP BY year, month, day, hour, location
UNION ALL
SELECT 'day', year, month, day, NULL::INTEGER, location, count(*)::BIGINT
FROM r GROUP BY year, month, day, location
UNION ALL
SELECT 'month', e.year, e.month, NULL::INTEGER, NULL::INTEGER, e.location, count(*)::BIGINT
FROM raw_events e JOIN hk USING (year, month, location)
GROUP BY e.year, e.month, e.location
UNION ALL
SELECT 'year', e.year, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, e.location, count(*)::BIGINT
FROM raw_events e JOIN yk USING (year, location)
GROUP BY e.year, e.location
"""


def view_path(views_dir: str, grain: str) -> str:
    return f"{views_dir.rstrip('/')}/{grain}"


def hourly_checkpointed(raw: DataFrame) -> DataFrame:
    """Hourly counts, materialised so every rollup reuses one raw scan."""
    return checkpointed(counts.location_counts(raw, "hour"), merge_partitions=True)


def store_views(spark: SparkSession, views_dir: str, all_views: DataFrame) -> None:
    """Upsert each grain's rows into its stored view."""
    for grain in counts.GRAINS:
        views.upsert_view(spark, view_path(views_dir, grain), counts.grain_rows(all_views, grain), grain)


def read_all_views(spark: SparkSession, views_dir: str) -> DataFrame:
    """The four stored views as one table with a ``grain`` column."""
    out = None
    for grain in counts.GRAINS:
        v = views.read_view(spark, view_path(views_dir, grain), grain)
        cols = [
            F.lit(grain).alias("grain"),
            *[
                (F.col(c) if c in v.columns else F.lit(None).cast("int")).alias(c)
                for c in ("year", "month", "day", "hour")
            ],
            "location",
            "count",
        ]
        v = v.select(*cols)
        out = v if out is None else out.unionByName(v)
    return out


def refresh_views(spark: SparkSession, raw: DataFrame, views_dir: str) -> DataFrame:
    """Recompute all four views from ``raw`` and upsert them; returns the stored views."""
    all_views = counts.roll_up(hourly_checkpointed(raw))
    store_views(spark, views_dir, all_views)
    return read_all_views(spark, views_dir)


def refresh_since(spark: SparkSession, raw: DataFrame, views_dir: str, since: dt.datetime) -> None:
    """Bring the stored views up to date with the raw rows ingested at or after ``since``.

    Only the days that such a row belongs to, however old, are counted again; months
    and years add their other days from the stored views. Doing it again changes nothing.
    """
    new = ids.ingested_ms(F.col("event_id")) >= int(since.timestamp() * 1000)
    days = [tuple(r) for r in raw.where(new).select("year", "month", "day").distinct().collect()]  # as many as the calendar has
    if days:
        touched = incremental_views_from_store(spark, raw, views_dir, among_days(days))
        store_views(spark, views_dir, checkpointed(touched, merge_partitions=True))


def incremental_views(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """View rows that a refresh of stored days [first, last] touches, with full totals.

    Hour and day rows of those days; month rows of their months and year
    rows of their years, for the locations the range holds, counting every
    raw row of the month or year. Only the years of the range are scanned.
    """
    years = list(range(first.year, last.year + 1))
    scoped = raw.filter(F.col("year").isin(years))
    hourly = hourly_checkpointed(scoped)
    in_range = hourly.filter(stored_days_predicate(first, last))
    month_keys = in_range.select("year", "month", "location").distinct()
    year_keys = in_range.select("year", "location").distinct()
    day_rows = in_range.groupBy("year", "month", "day", "location").agg(F.sum("count").alias("count"))
    month_rows = (
        hourly.join(month_keys, ["year", "month", "location"], "left_semi")
        .groupBy("year", "month", "location")
        .agg(F.sum("count").alias("count"))
    )
    year_rows = (
        hourly.join(year_keys, ["year", "location"], "left_semi")
        .groupBy("year", "location")
        .agg(F.sum("count").alias("count"))
    )

    def shaped(df: DataFrame, grain: str) -> DataFrame:
        return df.select(
            F.lit(grain).alias("grain"),
            *[
                (F.col(c) if c in schemas.GRAIN_KEYS[grain] else F.lit(None).cast("int")).alias(c)
                for c in ("year", "month", "day", "hour")
            ],
            "location",
            F.col("count").cast("long").alias("count"),
        )

    return (
        shaped(in_range, "hour")
        .unionByName(shaped(day_rows, "day"))
        .unionByName(shaped(month_rows, "month"))
        .unionByName(shaped(year_rows, "year"))
    )


def incremental_views_from_store(
    spark: SparkSession, raw: DataFrame, views_dir: str, in_range: Column
) -> DataFrame:
    """The view rows that some stored days touch, reading only those days' raw rows. in_range: condition on year, month and day.

    Month totals add the fresh day counts of the range to the stored day
    view's rows for the month's other days; year totals add those month
    totals to the stored month view's rows for the year's other months.
    This needs the stored day and month views to be current outside the
    range, which holds after any full or incremental refresh.
    """
    hourly = hourly_checkpointed(raw.filter(in_range))
    day_rows = hourly.groupBy("year", "month", "day", "location").agg(F.sum("count").alias("count"))
    months = hourly.select("year", "month").distinct()
    years = hourly.select("year").distinct()
    month_keys = hourly.select("year", "month", "location").distinct()
    year_keys = hourly.select("year", "location").distinct()

    other_days = (
        views.read_view(spark, view_path(views_dir, "day"), "day")
        .join(months, ["year", "month"], "left_semi")
        .filter(~in_range)
    )
    month_totals = (
        other_days.unionByName(day_rows)
        .groupBy("year", "month", "location")
        .agg(F.sum("count").alias("count"))
    )
    other_months = (
        views.read_view(spark, view_path(views_dir, "month"), "month")
        .join(years, ["year"], "left_semi")
        .join(months, ["year", "month"], "left_anti")
    )
    year_totals = (
        other_months.unionByName(month_totals)
        .groupBy("year", "location")
        .agg(F.sum("count").alias("count"))
    )

    def shaped(df: DataFrame, grain: str) -> DataFrame:
        return df.select(
            F.lit(grain).alias("grain"),
            *[
                (F.col(c) if c in schemas.GRAIN_KEYS[grain] else F.lit(None).cast("int")).alias(c)
                for c in ("year", "month", "day", "hour")
            ],
            "location",
            F.col("count").cast("long").alias("count"),
        )

    return (
        shaped(hourly, "hour")
        .unionByName(shaped(day_rows, "day"))
        .unionByName(shaped(month_totals.join(month_keys, ["year", "month", "location"], "left_semi"), "month"))
        .unionByName(shaped(year_totals.join(year_keys, ["year", "location"], "left_semi"), "year"))
    )


def refresh_days(
    spark: SparkSession,
    raw: DataFrame,
    views_dir: str,
    first: dt.date,
    last: dt.date,
    from_stored_views: bool = False,
) -> DataFrame:
    """Upsert the rows a refresh of [first, last] touches into the four stored views.

    With ``from_stored_views`` only the raw partitions of the range are read
    and month and year totals come from the stored views (which must be
    current outside the range); otherwise the range's years are rescanned.
    """
    if from_stored_views:
        touched = incremental_views_from_store(spark, raw, views_dir, stored_days_predicate(first, last))
    else:
        touched = incremental_views(raw, first, last)
    touched = checkpointed(touched, merge_partitions=True)
    store_views(spark, views_dir, touched)
    return touched
