"""Streams that remember earlier micro-batches, against plain versions over the whole topic, in one batch and in several. Deliveries are made up for the tests unless read from the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickhaven import jobs
from clickhaven.operators import ingest, peaks
from clickhaven.sources import topic
from clickhaven.sources.tables import read_locations, read_messages
from clickhaven.streaming import batches, silence
from clickhaven.streaming import ingest as stream_ingest
from tests.helpers import assert_same_rows, data_dir, spark_rows

HOUR = dt.timedelta(hours=1)
ONCE = {"availableNow": True}


def payload(location, n=0):
    return f'{{"messageId":{n},"timestamp":1700000000000,"location":"{location}"}}'


def delivered(spark, rows):
    """Deliveries given as hours since the start and payload."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(k, 0, start + h * HOUR, p) for k, (h, p) in enumerate(rows)], "msg_offset long, topic_partition int, received_at timestamp, payload string")


def ingested(spark, messages, folder, slices):
    """Offsets stored, with the stream stopped between slices of the topic and once without news."""
    paths = [f"{folder}/{name}" for name in ("raw", "rejects", "counts", "checkpoint")]
    parts = list(range(slices)) + [None]
    replay = topic.replay_by_arrival(messages, f"{folder}/topic", slices)
    for part in parts:
        at = next(replay) if part is not None else f"{folder}/topic"
        stream = topic.read_topic_stream(spark, at, "parquet", options=topic.REPLAYED)
        stream_ingest.start_exactly_once_ingest(stream, *paths, trigger=ONCE).awaitTermination()
    return paths


def plain_offsets(messages):
    rejected = {r["msg_offset"] for r in ingest.payload_rejects(messages).collect()}
    last, kept = {}, []
    for r in messages.orderBy("received_at", "msg_offset").collect():
        if r["msg_offset"] in rejected:
            continue
        before = last.get(r["payload"])
        if before is None or r["received_at"] - before > 24 * HOUR:
            kept.append(r["msg_offset"])
        last[r["payload"]] = r["received_at"]
    return sorted(kept), rejected


@pytest.mark.parametrize("slices", [1, 4])
def test_payloads_are_remembered_for_a_day_after_their_last_delivery(spark, tmp_path, slices):
    a, b = payload("CA", 1), payload("CA", 2)
    rows = [(0, a), (0, a), (20, a), (43, a), (67, a), (91.01, a), (1, b), (1.5, "null"), (1.6, "null"), (26, b), (99, None), (99, ""), (99.5, " " + a), (120, b)]
    messages = delivered(spark, sorted(rows, key=lambda r: r[0]))
    raw, rejects, counts, _ = ingested(spark, messages, tmp_path, slices)
    want, rejected = plain_offsets(messages)
    assert sorted(r["msg_offset"] for r in spark.read.parquet(raw).collect()) == want and len(want) == 6
    assert {r["msg_offset"] for r in spark.read.parquet(rejects).collect()} == rejected and len(rejected) == 4
    assert stream_ingest.read_live_counts(spark, counts).agg(F.sum("count")).first()[0] == len(want)


@pytest.mark.parametrize("slices", [1, 5])
def test_each_event_of_the_topic_is_stored_once(spark, tmp_path, slices):
    messages = read_messages(spark, data_dir("sf0.001"))
    raw, rejects, counts, _ = ingested(spark, messages, tmp_path, slices)
    want, rejected = plain_offsets(messages)
    decoded = ingest.valid_deliveries(ingest.decode_messages(messages.where(F.col("msg_offset").isin(want))))
    expected = ingest.to_raw_rows(decoded, "UTC", F.col("msg_offset")).select(*stream_ingest.STORED_ONCE.names)
    got = batches.read_batches(spark, raw, stream_ingest.STORED_ONCE)
    assert_same_rows(spark_rows(expected)[1], spark_rows(got)[1])
    assert {r["msg_offset"] for r in spark.read.parquet(rejects).collect()} == rejected
    hours = got.groupBy("year", "month", "day", "hour", "location").count()
    assert_same_rows(spark_rows(hours)[1], spark_rows(stream_ingest.read_live_counts(spark, counts))[1])


def test_each_payload_has_one_last_arrival(spark):
    rows = [(0, "a", "5"), (1, "a", "9"), (1, "a", "9"), (2, "b", "7"), (3, "b", "NULL"), (4, None, "6")]
    values = ", ".join(f"({n}L, {f'binary({d!r})' if d else 'NULL'}, {f'timestamp_seconds({t})' if t != 'NULL' else 'NULL'})" for n, d, t in rows)
    found = stream_ingest.without_copies(
        spark.sql(f"SELECT * FROM VALUES {values} AS t(msg_offset, digest, received_at)"),
        spark.sql("SELECT binary('c') AS digest, timestamp_seconds(3) AS received_at UNION ALL SELECT binary('a'), timestamp_seconds(4)"),
    )
    last = found.where("digest IS NOT NULL AND last").selectExpr("string(digest)", "unix_seconds(received_at)")
    assert sorted(map(tuple, last.collect())) == [("a", 9), ("b", 7), ("c", 3)]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n long, part string")
    memory = batches.Memory(str(tmp_path / "memory"), rows.schema)
    for batch in (0, 1, 1, 1):
        before = {r["n"] for r in memory.before(spark, batch).collect()}
        assert before == ({1, 2} if batch else set())
        memory.keep(rows.withColumn("n", F.col("n") + batch), batch)
        batches.write_batch(rows, str(tmp_path / "table"), batch, "part")
    assert {r["n"] for r in memory.before(spark, 2).collect()} == {2, 3}
    assert batches.read_batches(spark, str(tmp_path / "table"), rows.schema).count() == 4


def plain_silences(messages, codes):
    valid = ingest.valid_deliveries(ingest.decode_messages(messages)).select("location", "received_at").collect()
    first, last = messages.agg(F.min("received_at"), F.max("received_at")).first()
    found = []
    for code in codes:
        line = [first, *sorted(r["received_at"] for r in valid if r["location"] == code)]
        found += [(code, a, a + 12 * HOUR, b) for a, b in zip(line, line[1:] + [None]) if (b or last) - a > 12 * HOUR]
    return found


def watched(spark, messages, locations, folder, slices):
    raised = []
    for at in topic.replay_by_arrival(messages, f"{folder}/topic", slices):
        stream = topic.read_topic_stream(spark, at, "parquet", options=topic.REPLAYED)
        silence.start_silence_watch(stream, locations, f"{folder}/alerts", f"{folder}/checkpoint", trigger=ONCE).awaitTermination()
        raised.append(silence.read_alerts(spark, f"{folder}/alerts").count())
    return [tuple(r) for r in silence.read_alerts(spark, f"{folder}/alerts").collect()], raised


@pytest.mark.parametrize("slices", [1, 4])
def test_silences_are_noticed_while_they_last_and_once(spark, tmp_path, slices):
    heard = [(0, "CA"), (12, "CA"), (24.01, "CA"), (5, "TX"), (80, "TX"), (79, "zz")]
    messages = delivered(spark, sorted([(h, payload(c)) for h, c in heard] + [(2, "{"), (100, "null")], key=lambda r: r[0]))
    locations = spark.createDataFrame([("A", "a", " CA"), ("B", "b", "TX "), ("C", "c", "NY"), ("C", "c", "NY")], "upper_name string, name string, code string")
    found, raised = watched(spark, messages, locations, tmp_path, slices)
    want = plain_silences(messages, ["CA", "TX", "NY"])
    assert sorted(found, key=repr) == sorted(want, key=repr) and len(want) == 5
    if slices == 4:
        assert raised[0] == 3  # by the 25th hour CA's silence of 12.01 hours and those of TX and NY, which still last


def test_silences_of_the_topic(spark, tmp_path):
    folder = data_dir("sf0.001")
    messages, locations = read_messages(spark, folder), read_locations(spark, folder)
    want = plain_silences(messages, {r["code"].strip() for r in locations.collect()})
    assert sorted(map(tuple, jobs.silent_region_alerts(spark, folder).collect()), key=repr) == sorted(want, key=repr)
    assert sorted(watched(spark, messages, locations, tmp_path, 5)[0], key=repr) == sorted(want, key=repr)


def test_the_busiest_hour_crosses_clock_hours_and_the_earliest_wins(spark):
    raw = jobs.read_raw_events(spark, data_dir("sf0.001")).limit(1).drop("timestamp", "location", "message_id")
    minutes = {"CA": [50, 59, 70, 109, 110, 500, 501, 502, 503], "TX": [-61, -1, 0.5], "lost": [0]}
    rows = [(c, int(m * 60_000), k % 7) for c, own in minutes.items() for k, m in enumerate(own)]
    events = spark.createDataFrame([*rows, rows[0], ("TX", 0, 99)], "location string, ms long, message_id long")
    found = peaks.busiest_stretch(events.withColumn("timestamp", F.timestamp_millis("ms")).crossJoin(raw))
    assert {(r["location"], r["at"], r["events"]) for r in found.withColumn("at", F.unix_millis("window_start") / 60_000).collect()} == {("CA", 50, 4), ("TX", -1, 2)}
