"""Physical plans: pruning, pushdown, a single raw scan, no Python in the hot path."""

import datetime as dt

from clickhaven import jobs
from clickhaven.operators import counts, ingest
from clickhaven.plans import refresh
from clickhaven.sources import raw_table, views
from clickhaven.sources.tables import read_messages, read_raw, read_raw_events
from tests.helpers import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_period_read_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "hour")
    views.replace_view(spark, path, counts.location_counts(read_raw_events(spark, data_dir("sf0.001")), "hour"), "hour")
    df = views.read_hour_view_period(spark, path, dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1), ["GR"])
    text = plan(df)
    filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "= 2024)" in filters and "= 11)" in filters
    assert "EqualTo(location,GR)" in text


def test_raw_period_read_prunes_day_partitions(spark, tmp_path):
    path = str(tmp_path / "raw")
    raw_table.write_raw(read_raw_events(spark, data_dir("sf0.001")), path, mode="overwrite")
    df = raw_table.read_raw_by_days(spark, path, dt.date(2024, 12, 30), dt.date(2025, 1, 2))
    filters = plan(df).split("PartitionFilters: [")[1].split("], ")[0]
    assert "day#" in filters and "year#" in filters and "= 2024)" in filters
    stored = {(r["year"], r["month"], r["day"]) for r in df.select("year", "month", "day").distinct().collect()}
    assert stored <= {(2024, 12, 30), (2024, 12, 31), (2025, 1, 1), (2025, 1, 2)}


def test_flat_raw_period_read_pushes_filters_down(spark):
    df = read_raw_events(spark, data_dir("sf0.001")).filter(
        raw_table.stored_days_predicate(dt.date(2024, 12, 20), dt.date(2025, 1, 5))
    )
    assert "PushedFilters: [Or(" in plan(df) or "PushedFilters: [Or" in plan(df)


def test_counts_read_only_needed_columns(spark):
    text = plan(jobs.location_counts_hour(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<year:int,month:int,day:int,hour:int,location:string>" in text
    assert "HashAggregate" in text and "partial_count" in text


def test_refresh_scans_raw_once(spark):
    raw = read_raw_events(spark, data_dir("sf0.001"))
    hourly = refresh.hourly_checkpointed(raw)
    text = plan(counts.roll_up(hourly))
    assert "raw_events.parquet" not in text  # the rollup reads the materialised hourly rows only


def test_decoding_stays_on_the_jvm_and_parses_once(spark):
    df = ingest.payload_rejects(read_messages(spark, data_dir("sf0.001")))
    text = plan(df)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert text.count("parseJson") == 1
    assert "Generate inline" in text


def test_department_range_lookup_is_a_broadcast_hash_join(spark):
    text = plan(jobs.product_department_mismatch(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_reconcile_is_one_aggregation_without_a_join(spark):
    text = plan(jobs.hour_count_reconcile(spark, data_dir("sf0.001")))
    assert "Join" not in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in text


def test_redelivery_shuffle_carries_digests_not_payloads(spark):
    text = plan(jobs.message_redeliveries(spark, data_dir("sf0.001")))
    exchange = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert exchange and all("payload" not in line for line in exchange)
    assert "digest" in exchange[0]


def test_counts_shuffle_only_partial_results(spark):
    text = plan(jobs.location_counts_year(spark, data_dir("sf0.001")))
    lines = text.splitlines()
    exchange_at = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert "partial_count" in lines[exchange_at + 1]


def test_standing_refresh_counts_touched_days_only(spark, tmp_path):
    raw_path, views_dir = str(tmp_path / "raw"), str(tmp_path / "views")
    raw_table.write_raw(read_raw_events(spark, data_dir("sf0.001")), raw_path)
    refresh.refresh_views(spark, read_raw(spark, raw_path), views_dir)
    days = raw_table.among_days([(2024, 12, 30), (2024, 12, 31), (2025, 1, 2)])
    counted = read_raw(spark, raw_path).where(days)
    filters = plan(counted).split("PartitionFilters: [")[1].split("], ")[0]
    assert "year#" in filters and "IN (30,31)" in filters
    assert {(r["year"], r["month"], r["day"]) for r in counted.select("year", "month", "day").distinct().collect()} <= {(2024, 12, 30), (2024, 12, 31), (2025, 1, 2)}
    again = refresh.incremental_views_from_store(spark, read_raw(spark, raw_path), views_dir, days)
    stored = refresh.read_all_views(spark, views_dir)
    assert again.count() > 0 and again.exceptAll(stored.select(*again.columns)).count() == 0
