"""Jobs that span several stored tables, and reports, on whole tables and on rows made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickhaven import jobs, schemas
from clickhaven.functions.ids import TICKS_PER_MS, UUID_EPOCH_OFFSET_TICKS
from clickhaven.operators import counts, ingest, sales
from clickhaven.plans import curation, recovery, refresh
from clickhaven.sources import topic
from clickhaven.sources.tables import read_departments, read_locations, read_raw, read_raw_events
from clickhaven.streaming import ingest as stream_ingest
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

UTC = dt.timezone.utc


def _event(**fields):
    base = dict(
        year=2024, month=5, day=1, hour=0, minutes=0, event_id="e", message_id=1,
        timestamp=dt.datetime(2024, 5, 1, tzinfo=UTC), visit_origin="web", location="GR", department="Toys",
        product_id=5, quantity=1, action="purchase", transaction_id=1, payment_type="card", shipment_type="air",
    )
    return tuple((base | fields)[c] for c in schemas.RAW_COLUMNS)


def test_served_counts_do_not_depend_on_the_handover(spark):
    folder = data_dir("odd")
    _, valid = duckdb_rows(f"SELECT count(*) FROM ({ingest.DECODED_MESSAGES_SQL}) WHERE reason IS NULL", folder)
    served = jobs.lambda_end_to_end(spark, folder).collect()
    earlier = jobs.lambda_end_to_end(spark, folder, dt.datetime(2024, 6, 1, tzinfo=UTC)).collect()
    assert all(r["count"] == r.batch_count + r.live_count for r in served)
    assert sum(r.live_count for r in served) > 0 < sum(r.batch_count for r in served)
    assert_same_rows([r[:6] + (r["count"],) for r in served], [r[:6] + (r["count"],) for r in earlier])
    for grain in counts.GRAINS:
        assert sum(r["count"] for r in served if r.grain == grain) == valid[0][0]


def test_standing_views_equal_a_full_refresh(spark, tmp_path):
    folder = data_dir("odd")
    _, expected = duckdb_rows(counts.ALL_VIEWS_SQL, folder)
    rows = jobs.standing_view_refresh(spark, folder).collect()
    assert_same_rows(expected, [r[:6] + (r["count"],) for r in rows])
    assert any(r.previous_count is None for r in rows) and any(r.previous_count == r["count"] for r in rows)

    views, raw = str(tmp_path / "views"), read_raw_events(spark, folder)
    refresh.refresh_views(spark, raw, views)
    refresh.refresh_since(spark, raw, views, jobs.HANDOVER)
    assert_same_rows(expected, spark_rows(refresh.read_all_views(spark, views))[1])


def test_clean_events(spark):
    raw = spark.createDataFrame(
        [
            _event(event_id="kept", location=" gr ", department="null", visit_origin="null", action="save for later"),
            _event(event_id="elsewhere", location="XX"),
            _event(event_id="no time", timestamp=dt.datetime(1970, 1, 1, tzinfo=UTC)),
        ],
        schemas.RAW,
    )
    locations = spark.createDataFrame([("GREECE", " Greece ", " GR")], schemas.LOCATIONS)
    departments = spark.createDataFrame([(1, "Books")], schemas.DEPARTMENTS)
    rows = {r.event_id: r for r in curation.curated_events(raw, locations, departments).collect()}
    kept = rows["kept"]
    assert (kept.location, kept.region_name, kept.department, kept.visit_origin) == ("GR", "Greece", "Books", None)
    assert (kept.quantity, kept.payment_type, kept.shipment_type, kept.reason) == (0, "none", "none", None)
    assert rows["elsewhere"].reason == "unknown_location" and rows["no time"].reason == "lost_time"


def test_clean_events_and_quarantine_hold_every_event(spark):
    folder = data_dir("odd")
    raw, places = read_raw_events(spark, folder), read_locations(spark, folder)
    judged = curation.curated_events(raw, places, read_departments(spark, folder))
    whole = raw.select(*schemas.EVENT_IDENTITY).distinct().count()
    assert judged.count() == whole
    assert jobs.curated_events(spark, folder).count() == judged.where("reason IS NULL").count() < whole


def test_rejected_messages_are_repaired_once(spark, tmp_path):
    ms = 1_700_000_000_123
    ticks = ms * TICKS_PER_MS + UUID_EPOCH_OFFSET_TICKS + 7
    # Faulty messages made up for the test, and whether they can be repaired.
    cases = [
        ({"timestamp": str(ms), "location": 'C"A'}, True),
        ({"timestamp": f"00{ms}", "location": "CA", "productId": "-7"}, True),
        ({"location": "CA", "transactionId": ticks}, True),
        ({"timestamp": None, "location": "CA", "transactionId": str(ticks)}, True),
        ({"timestamp": -5, "location": "CA", "transactionId": ticks}, True),
        ({"timestamp": -5, "location": "CA"}, False),
        ({"timestamp": ms, "transactionId": ticks}, False),
        ({"timestamp": str(ms), "location": "CA", "quantity": 1.5}, False),
        ({"timestamp": str(ms), "location": "CA", "quantity": "+1"}, False),
        ({"timestamp": str(ms), "location": 5}, False),
    ]
    payloads = [json.dumps(c) for c, _ in cases] + [json.dumps(cases[0][0])[:-1], "", None]
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    messages = spark.createDataFrame([(i, 0, now, p) for i, p in enumerate(payloads)], schemas.MESSAGES)
    rejects = ingest.payload_rejects(messages)
    assert rejects.count() == len(payloads)
    raw, log, left = (str(tmp_path / n) for n in ("raw", "recovered", "quarantine"))
    good = [i for i, (_, repaired) in enumerate(cases) if repaired]
    for _ in range(2):
        found = recovery.recover_rejects(spark, rejects, raw, log, left).orderBy("msg_offset").collect()
        assert [r.msg_offset for r in found] == good
        assert spark.read.parquet(raw).count() == len(good)
        assert spark.read.parquet(left).count() == len(payloads) - len(good)
    assert found[0].location == 'C"A' and found[1].product_id == -7
    millis = spark.read.parquet(raw).select(F.unix_millis("timestamp")).distinct().collect()
    assert [r[0] for r in millis] == [ms]


def test_recovery_repeats_no_row_after_a_stop_and_keeps_streamed_rows(spark, tmp_path, monkeypatch):
    raw, log, left = (str(tmp_path / n) for n in ("raw", "recovered", "quarantine"))
    source = topic.read_topic_stream(spark, data_dir("odd") + "/event_messages.parquet", "parquet")
    stream_ingest.start_stream_ingest(
        source, raw, str(tmp_path / "rejects"), str(tmp_path / "checkpoint"), trigger=jobs.AVAILABLE_NOW
    ).awaitTermination()
    streamed = read_raw(spark, raw).count()
    rejects = spark.read.schema(schemas.REJECTS).parquet(str(tmp_path / "rejects"))
    store = recovery.write_batch

    def stop_before_the_record(rows, path, *rest):
        if path == log:
            raise InterruptedError
        store(rows, path, *rest)

    monkeypatch.setattr(recovery, "write_batch", stop_before_the_record)
    with pytest.raises(InterruptedError):
        recovery.recover_rejects(spark, rejects, raw, log, left)
    monkeypatch.undo()
    recovered = recovery.recover_rejects(spark, rejects, raw, log, left).count()
    assert recovered and read_raw(spark, raw).count() == streamed + recovered


def test_recovered_rows_are_new_to_the_raw_table(spark):
    folder = data_dir("odd")
    recovered = jobs.reject_recovery(spark, folder)
    _, stored = duckdb_rows(f"SELECT event_id FROM ({ingest.EVENT_IDS_SQL})", folder)
    ids = {r.event_id for r in recovered.select("event_id").collect()}
    assert ids and not ids & {r[0] for r in stored}


def test_best_sellers_rank_ties_and_the_month_before(spark):
    april = dt.datetime(2024, 4, 30, 23, tzinfo=UTC)
    rows = [
        _event(product_id=7, quantity=2), _event(product_id=7, quantity=2),  # one event, stored twice
        _event(product_id=5, quantity=2), _event(product_id=0, quantity=9), _event(product_id=9, action="click ad"),
        _event(product_id=7, quantity=1, timestamp=april),
    ]
    found = sales.best_sellers(spark.createDataFrame(rows, schemas.RAW), top=10).orderBy("month", "rank")
    assert [tuple(r) for r in found.collect()] == [
        (2024, 4, "Toys", 1, 7, 1, None), (2024, 5, "Toys", 1, 5, 2, None), (2024, 5, "Toys", 2, 7, 2, 1),
    ]
