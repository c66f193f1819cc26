"""Stored views: refresh is repeatable and an incremental refresh agrees with a full one."""

import datetime as dt

from pyspark.sql import functions as F

from clickhaven.plans import refresh
from clickhaven.sources.tables import read_raw_events
from tests.helpers import assert_same_rows, data_dir, spark_rows


def stored(spark, views_dir):
    return spark_rows(refresh.read_all_views(spark, views_dir))[1]


def test_full_then_incremental_refresh_leaves_views_unchanged(spark, tmp_path):
    raw = read_raw_events(spark, data_dir("odd"))
    views_dir = str(tmp_path / "views")
    first = spark_rows(refresh.refresh_views(spark, raw, views_dir))[1]
    assert sum(c for g, *_, c in first if g == "year") == raw.count()

    refresh.refresh_views(spark, raw, views_dir)
    assert_same_rows(first, stored(spark, views_dir), "rerun")

    touched = refresh.refresh_days(spark, raw, views_dir, dt.date(2024, 11, 25), dt.date(2024, 12, 2))
    assert touched.filter(F.col("grain") == "year").count() > 0
    assert_same_rows(first, stored(spark, views_dir), "incremental refresh")


def test_incremental_refresh_replaces_stale_rows(spark, tmp_path):
    raw = read_raw_events(spark, data_dir("odd"))
    views_dir = str(tmp_path / "views")
    # Views built from history before the range, then the range is refreshed.
    before = raw.filter(
        (F.col("year") < 2024) | ((F.col("year") == 2024) & (F.col("month") < 11))
        | ((F.col("year") == 2024) & (F.col("month") == 11) & (F.col("day") < 25))
    )
    refresh.refresh_views(spark, before, views_dir)
    touched = spark_rows(refresh.refresh_days(spark, raw, views_dir, dt.date(2024, 11, 25), dt.date(2024, 12, 2)))[1]
    full = {r[:6]: r[6] for r in spark_rows(refresh.refresh_views(spark, raw, str(tmp_path / "full")))[1]}
    for row in touched:
        assert full[row[:6]] == row[6]
    now = {r[:6]: r[6] for r in stored(spark, views_dir)}
    for row in touched:
        assert now[row[:6]] == row[6]


def test_refresh_from_stored_views_equals_rescan(spark, tmp_path):
    raw = read_raw_events(spark, data_dir("odd"))
    first, last = dt.date(2024, 11, 25), dt.date(2024, 12, 2)
    rescan = spark_rows(refresh.incremental_views(raw, first, last))[1]
    views_dir = str(tmp_path / "views")
    refresh.refresh_views(spark, raw, views_dir)
    from_store = spark_rows(refresh.refresh_days(spark, raw, views_dir, first, last, from_stored_views=True))[1]
    assert_same_rows(rescan, from_store, "from stored views")
    # Stale stored rows inside the range do not leak into the totals.
    stale_dir = str(tmp_path / "stale")
    before = raw.filter(~refresh.stored_days_predicate(first, last))
    refresh.refresh_views(spark, before, stale_dir)
    got = spark_rows(refresh.refresh_days(spark, raw, stale_dir, first, last, from_stored_views=True))[1]
    assert_same_rows(rescan, got, "from views built without the range")


def test_few_hourly_counts_take_few_partitions(spark):
    raw = read_raw_events(spark, data_dir("odd"))
    assert refresh.hourly_checkpointed(raw).rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
