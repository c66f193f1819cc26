"""Event counts per location per calendar period: the batch views.

Every count is ``count(*)`` as a partial plus final hash aggregation: each
task pre-aggregates its rows, so a hot location costs one partial row per
task and key, never a whole group in one task. Views are tiny next to the
raw table (periods x locations), so the rollups above the hourly view run
on already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import calendar

GRAINS = ("hour", "day", "month", "year")

LOCATION_COUNTS_HOUR_SQL = """
SELECT year, month, day, hour, location, count(*)::BIGINT AS count
FROM raw_events GROUP BY year, month, day, hour, location
"""
LOCATION_COUNTS_DAY_SQL = """
SELECT year, month, day, location, count(*)::BIGINT AS count
FROM raw_events GROUP BY year, month, day, location
"""
LOCATION_COUNTS_MONTH_SQL = """
SELECT year, month, location, count(*)::BIGINT AS count
FROM raw_events GROUP BY year, month, location
"""
LOCATION_COUNTS_YEAR_SQL = """
SELECT year, location, count(*)::BIGINT AS count
FROM raw_events GROUP BY year, location
"""
ALL_VIEWS_SQL = """
SELECT 'hour' AS grain, year, month, day, hour, location, count(*)::BIGINT AS count
FROM raw_events GROUP BY year, month, day, hour, location
UNION ALL
SELECT 'day', year, month, day, NULL::INTEGER, location, count(*)::BIGINT
FROM raw_events GROUP BY year, month, day, location
UNION ALL
SELECT 'month', year, month, NULL::INTEGER, NULL::INTEGER, location, count(*)::BIGINT
FROM raw_events GROUP BY year, month, location
UNION ALL
SELECT 'year', year, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, location, count(*)::BIGINT
FROM raw_events GROUP BY year, location
"""
LOCATION_COUNTS_HOUR_ZONED_SQL = """
WITH t AS (SELECT timezone('America/New_York', "timestamp") AS lt, location FROM raw_events)
SELECT year(lt)::INTEGER AS year, month(lt)::INTEGER AS month, day(lt)::INTEGER AS day,
       hour(lt)::INTEGER AS hour, location, count(*)::BIGINT AS count
FROM t GROUP BY ALL
"""
DEDUP_LOCATION_COUNTS_HOUR_SQL = """
WITH d AS (
  SELECT DISTINCT message_id, "timestamp", visit_origin, location, department, product_id,
         quantity, action, transaction_id, payment_type, shipment_type
  FROM raw_events
), t AS (SELECT timezone('UTC', "timestamp") AS ut, location FROM d)
SELECT year(ut)::INTEGER AS year, month(ut)::INTEGER AS month, day(ut)::INTEGER AS day,
       hour(ut)::INTEGER AS hour, location, count(*)::BIGINT AS count
FROM t GROUP BY ALL
"""


def location_counts(rows: DataFrame, grain: str) -> DataFrame:
    """Rows per (calendar key of ``grain``, location); the calendar columns are taken as given."""
    keys = schemas.GRAIN_KEYS[grain]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def roll_up(hourly: DataFrame, measures: tuple[str, ...] = ("count",)) -> DataFrame:
    """The four grains from an hourly view, as one table told apart by ``grain``.

    The coarser grains sum already-aggregated hourly rows with one grouping
    set aggregation; ``grouping_id`` tells the sets apart.
    """
    rolled = hourly.groupingSets(
        [
            ["year", "month", "day", "location"],
            ["year", "month", "location"],
            ["year", "location"],
        ],
        "year",
        "month",
        "day",
        "location",
    ).agg(*[F.sum(m).cast("long").alias(m) for m in measures], F.grouping_id().alias("_gid"))
    # grouping_id bits follow (year, month, day, location): day set -> 0, month -> 2, year -> 6
    grain = (
        F.when(F.col("_gid") == 0, F.lit("day"))
        .when(F.col("_gid") == 2, F.lit("month"))
        .otherwise(F.lit("year"))
    )
    coarse = rolled.select(
        grain.alias("grain"),
        "year",
        "month",
        "day",
        F.lit(None).cast("int").alias("hour"),
        "location",
        *measures,
    )
    fine = hourly.select(F.lit("hour").alias("grain"), "year", "month", "day", "hour", "location", *measures)
    return fine.unionByName(coarse)


def all_views(raw: DataFrame) -> DataFrame:
    """The hour, day, month and year views of raw rows in one table with a ``grain`` column."""
    return roll_up(location_counts(raw, "hour"))


def grain_rows(all_views_df: DataFrame, grain: str) -> DataFrame:
    """The rows of one grain from an ``all_views`` table, in that view's columns."""
    cols = [f.name for f in schemas.view_schema(grain).fields]
    return all_views_df.filter(F.col("grain") == grain).select(*cols)


def location_counts_zoned(raw: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Hourly counts per location with calendar parts recomputed from the event time in ``zone``."""
    parts = calendar.parts_from_ts(F.col("timestamp"), zone, minutes=False)
    return location_counts(raw.select(*[v.alias(k) for k, v in parts.items()], "location"), "hour")


def hourly_counts_from_ms(rows: DataFrame, ms_col: str = "timestamp", zone: str = "UTC") -> DataFrame:
    """Hourly counts per location of rows whose event time is epoch ms."""
    parts = calendar.parts_from_ms(F.col(ms_col), zone, minutes=False)
    return location_counts(rows.select(*[v.alias(k) for k, v in parts.items()], "location"), "hour")


def dedup_location_counts_hour(raw: DataFrame) -> DataFrame:
    """Distinct events per location per UTC hour; redelivered copies count once."""
    distinct_events = raw.select(*schemas.EVENT_IDENTITY).distinct()
    parts = calendar.parts_from_ts(F.col("timestamp"), "UTC", minutes=False)
    return location_counts(
        distinct_events.select(*[v.alias(k) for k, v in parts.items()], "location"), "hour"
    )
