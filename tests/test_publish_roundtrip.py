"""Publish generated events to a topic folder, stream them back in, and get the same events."""

from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.operators import synthetic
from clickhaven.sources import topic
from clickhaven.sources.tables import read_departments, read_locations, read_raw
from clickhaven.streaming import batches
from clickhaven.streaming import ingest as stream_ingest
from tests.helpers import assert_same_rows, data_dir


def test_published_events_ingest_back_unchanged(spark, tmp_path):
    folder = data_dir("sf0.001")
    events = synthetic.synthetic_events(
        spark, read_locations(spark, folder), read_departments(spark, folder), n=400, seed=11
    )
    topic_dir = str(tmp_path / "topic")
    topic.publish(synthetic.encode_wire(events), topic_dir, "text")

    stream = topic.read_topic_stream(spark, topic_dir, "text")
    raw_path = str(tmp_path / "raw")
    stream_ingest.start_stream_ingest(
        stream, raw_path, str(tmp_path / "rejects"), str(tmp_path / "ckpt"), trigger={"availableNow": True}
    ).awaitTermination()
    raw = read_raw(spark, raw_path)

    expected = events.select(
        "messageId", "timestamp", "visitOrigin", "location", "department", "productId",
        "quantity", "action", "transactionId", "paymentType", "shipmentType",
    ).collect()
    got = raw.select(
        "message_id", F.unix_millis("timestamp"), "visit_origin", "location", "department",
        "product_id", "quantity", "action", "transaction_id", "payment_type", "shipment_type",
    ).collect()
    assert_same_rows([tuple(r) for r in expected], [tuple(r) for r in got], "round trip")
    assert batches.read_batches(spark, str(tmp_path / "rejects"), schemas.REJECTS).count() == 0
    # Republishing identical events gives identical payloads, hence identical event ids.
    again = str(tmp_path / "topic2")
    topic.publish(synthetic.encode_wire(events), again, "text")
    assert sorted(r[0] for r in spark.read.text(topic_dir).collect()) == sorted(
        r[0] for r in spark.read.text(again).collect()
    )
