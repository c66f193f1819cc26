"""Jobs that replay the captured topic in order of arrival, and exact instants of late deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from clickhaven import jobs
from clickhaven.functions import wire
from clickhaven.operators import arrival
from tests.helpers import data_dir


def test_text_after_an_object_is_malformed_whatever_it_imitates(spark):
    # Made up for the test: payloads that try to close the decoder's own wrapper.
    texts = ['{"timestamp":5,"location":"CA"},"\\u0001"] trailing {', '{"timestamp":5,"location":"CA"},"\\u0001"', '{"timestamp":5,"location":"CA"}']
    rows = wire.with_decoded(spark.createDataFrame([(t,) for t in texts], "payload string")).collect()
    assert [r["reason"] for r in rows] == ["malformed_json", "malformed_json", None]


def test_watermark_drops_late_events_and_batches_add_up(spark):
    tables = data_dir("sf0.001")
    total = jobs.live_hour_view(spark, tables).agg(F.sum("count")).first()[0]
    batches = jobs.microbatch_hour_counts(spark, tables)
    assert batches.select("batch_id").distinct().count() > 1
    assert batches.agg(F.sum("count")).first()[0] == total
    assert 0 < jobs.live_hour_view_watermark(spark, tables, watermark="0 seconds").agg(F.sum("count")).first()[0] <= total


def test_late_deliveries_keep_instants_in_the_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first_pass = int(dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc).timestamp())
        rows = spark.createDataFrame([(1, first_pass - 60, 9_000_000_000), (2, first_pass, 0)], "msg_offset long, at long, event_ms long")
        late = arrival.late_deliveries(rows.withColumn("received_at", F.timestamp_seconds("at")))
        assert late.select("msg_offset", F.unix_seconds("received_at")).collect() == [(2, first_pass)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_default_number_of_synthetic_events(spark):
    assert jobs.synthetic_events(spark, data_dir("sf0.001")).count() == 1_000_000
