"""Every job returns an empty result, not an error, when no events exist yet."""

import os

import pyarrow.parquet as pq
import pytest

from clickhaven import jobs
from tests.helpers import data_dir

JOBS = [
    "raw_ingest_stream", "raw_ingest_backfill", "payload_rejects", "json_infer", "late_messages",
    "live_hour_view", "live_hour_view_watermark", "microbatch_hour_counts", "live_view_rebuild",
    "batch_views_refresh", "incremental_view_refresh", "view_upsert", "view_read_by_period",
    "raw_dedup", "ingest_lag_by_day", "ingest_lag_quantiles_approx", "serving_hour_view",
    "hour_count_reconcile", "unknown_locations", "exactly_once_ingest", "silent_region_alerts",
    "busiest_60_minutes", "product_reach_approx", "producer_run_gaps", "raw_table_compaction",
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("event_messages", "raw_events", "locations", "departments"):
        source = pq.read_table(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        if table in ("event_messages", "raw_events"):
            source = source.slice(0, 0)
        pq.write_table(source, str(folder / f"{table}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).count() == 0
