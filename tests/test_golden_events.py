"""Eleven hand-made events around hour, year, leap-day and daylight-saving edges.

The events are made up for the test. They arrive in four batches A-D; the
last one is an event from two hours earlier arriving after events of November.
"""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickhaven.operators import counts, ingest
from clickhaven.schemas import MESSAGES
from clickhaven.sources import topic, views
from clickhaven.streaming import live_view

BASE = {
    "messageId": 0,
    "timestamp": 0,
    "visitOrigin": "mobile",
    "location": "CA",
    "department": "TV & Video",
    "productId": 42,
    "quantity": 3,
    "action": "purchase",
    "transactionId": 139233600000000000,
    "paymentType": "paypal",
    "shipmentType": "pickup",
}
# (messageId, epoch ms, location, batch)
EVENTS = [
    (1, 1704067199999, "CA", "A"),
    (2, 1704067200000, "CA", "A"),
    (3, 1704069000000, "CA", "A"),
    (4, 1704069900000, "NY", "A"),
    (5, 1704070799999, "CA", "B"),
    (6, 1704070800000, "CA", "B"),
    (7, 1704189600000, "CA", "B"),
    (8, 1709208000000, "CA", "B"),
    (9, 1730611800000, "NY", "C"),
    (10, 1730615400000, "NY", "C"),
    (11, 1704067800000, "CA", "D"),
]


def payload(mid, ms, loc):
    return json.dumps({**BASE, "messageId": mid, "timestamp": ms, "location": loc}, separators=(",", ":"))


def rows_of(batch=None):
    return [
        (mid, 0, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=mid), payload(mid, ms, loc))
        for mid, ms, loc, b in EVENTS
        if batch is None or b == batch
    ]


@pytest.fixture(scope="module")
def raw(spark):
    raw_rows, rejects = ingest.split_deliveries(spark.createDataFrame(rows_of(), MESSAGES))
    assert rejects.count() == 0
    return raw_rows.cache()


def view(df, keys):
    return sorted(tuple(r) for r in df.select(*keys, "count").collect())


def test_hour_view(raw):
    assert view(counts.location_counts(raw, "hour"), ["year", "month", "day", "hour", "location"]) == [
        (2023, 12, 31, 23, "CA", 1),
        (2024, 1, 1, 0, "CA", 4),
        (2024, 1, 1, 0, "NY", 1),
        (2024, 1, 1, 1, "CA", 1),
        (2024, 1, 2, 10, "CA", 1),
        (2024, 2, 29, 12, "CA", 1),
        (2024, 11, 3, 5, "NY", 1),
        (2024, 11, 3, 6, "NY", 1),
    ]


def test_day_month_year_views(raw):
    assert view(counts.location_counts(raw, "day"), ["year", "month", "day", "location"]) == [
        (2023, 12, 31, "CA", 1),
        (2024, 1, 1, "CA", 5),
        (2024, 1, 1, "NY", 1),
        (2024, 1, 2, "CA", 1),
        (2024, 2, 29, "CA", 1),
        (2024, 11, 3, "NY", 2),
    ]
    assert view(counts.location_counts(raw, "month"), ["year", "month", "location"]) == [
        (2023, 12, "CA", 1),
        (2024, 1, "CA", 6),
        (2024, 1, "NY", 1),
        (2024, 2, "CA", 1),
        (2024, 11, "NY", 2),
    ]
    # The yearly view holds the whole year's count.
    assert view(counts.location_counts(raw, "year"), ["year", "location"]) == [
        (2023, "CA", 1),
        (2024, "CA", 7),
        (2024, "NY", 3),
    ]


def test_rollup_equals_direct_grains(raw):
    allv = counts.all_views(raw)
    for grain in counts.GRAINS:
        keys = [c for c in ("year", "month", "day", "hour") if c in counts.schemas.GRAIN_KEYS[grain]]
        assert view(counts.grain_rows(allv, grain), keys + ["location"]) == view(
            counts.location_counts(raw, grain), keys + ["location"]
        )
        assert allv.filter(F.col("grain") == grain).agg(F.sum("count")).first()[0] == len(EVENTS)


def test_repeated_autumn_hour_in_new_york(raw):
    zoned = counts.location_counts_zoned(raw, "America/New_York")
    ny = zoned.filter((F.col("location") == "NY") & (F.col("month") == 11)).collect()
    assert [(r["year"], r["month"], r["day"], r["hour"], r["count"]) for r in ny] == [(2024, 11, 3, 1, 2)]


def test_upsert_keeps_untouched_rows(spark, tmp_path):
    path = str(tmp_path / "year")
    stored = spark.createDataFrame([(2023, "CA", 1), (2024, "CA", 7), (2024, "NY", 3)], "year int, location string, count bigint")
    fresh = spark.createDataFrame([(2024, "CA", 9), (2024, "TX", 1)], "year int, location string, count bigint")
    views.replace_view(spark, path, stored, "year")
    expected = [(2023, "CA", 1), (2024, "CA", 9), (2024, "NY", 3), (2024, "TX", 1)]
    for _ in range(2):
        views.upsert_view(spark, path, fresh, "year")
        assert view(views.read_view(spark, path, "year"), ["year", "location"]) == expected
    views.upsert_view(spark, path, fresh.limit(0), "year")
    assert view(views.read_view(spark, path, "year"), ["year", "location"]) == expected


def _add_batch(folder, batch, seq):
    table = pa.Table.from_pylist(
        [dict(zip(MESSAGES.fieldNames(), r)) for r in rows_of(batch)],
        schema=pa.schema(
            [("msg_offset", pa.int64()), ("topic_partition", pa.int32()),
             ("received_at", pa.timestamp("us", tz="UTC")), ("payload", pa.string())]
        ),
    )
    path = os.path.join(folder, f"batch-{seq}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + seq * 10, 1_700_000_000 + seq * 10))


def _ca_midnight(spark, path):
    rows = views.read_view(spark, path, "hour").filter(
        (F.col("year") == 2024) & (F.col("month") == 1) & (F.col("day") == 1) & (F.col("hour") == 0)
        & (F.col("location") == "CA")
    ).collect()
    return rows[0]["count"] if rows else None


@pytest.mark.parametrize("watermark,expected", [(None, [2, 3, 3, 4]), ("2 hours", [2, 3, 3, 3])])
def test_live_view_running_totals_across_restarts(spark, tmp_path, watermark, expected):
    topic_dir, view_path, ckpt = str(tmp_path / "topic"), str(tmp_path / "hour"), str(tmp_path / "ckpt")
    os.makedirs(topic_dir)
    seen = []
    for seq, batch in enumerate("ABCD"):
        _add_batch(topic_dir, batch, seq)
        stream = topic.read_topic_stream(spark, topic_dir, "parquet", max_files_per_trigger=1)
        q = live_view.start_live_hour_view(stream, view_path, ckpt, {"availableNow": True}, watermark)
        q.awaitTermination()
        seen.append(_ca_midnight(spark, view_path))
    assert seen == expected
    if watermark is None:
        final = views.read_view(spark, view_path, "hour")
        assert final.agg(F.sum("count")).first()[0] == len(EVENTS)


def test_microbatch_counts_are_per_batch(spark, tmp_path):
    topic_dir = str(tmp_path / "topic")
    os.makedirs(topic_dir)
    for seq, batch in enumerate("ABCD"):
        _add_batch(topic_dir, batch, seq)
    stream = topic.read_topic_stream(spark, topic_dir, "parquet", max_files_per_trigger=1)
    out = str(tmp_path / "counts")
    live_view.start_microbatch_counts(stream, out, str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out).filter(
        (F.col("year") == 2024) & (F.col("month") == 1) & (F.col("day") == 1) & (F.col("hour") == 0)
        & (F.col("location") == "CA")
    )
    assert sorted((r["batch_id"], r["count"]) for r in got.collect()) == [(0, 2), (1, 1), (3, 1)]
