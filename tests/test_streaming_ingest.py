"""Stream ingest: same rows as the batch backfill, across stops and restarts."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickhaven.operators import ingest
from clickhaven.sources import topic
from clickhaven.sources.tables import read_messages, read_raw
from clickhaven.streaming import ingest as stream_ingest
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows


def _split_topic(folder, parts):
    """The shared topic split into files by msg_offset % parts, with increasing modification times."""
    table = pq.read_table(os.path.join(data_dir("odd"), "event_messages.parquet"))
    offsets = table.column("msg_offset").to_pylist()
    paths = []
    for i in range(parts):
        mask = [o % parts == i for o in offsets]
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def test_stream_ingest_survives_a_restart(spark, tmp_path):
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_topic(str(staged), 3)
    raw_path, rej_path, ckpt = str(tmp_path / "raw"), str(tmp_path / "rejects"), str(tmp_path / "ckpt")

    def run():
        stream = topic.read_topic_stream(spark, str(topic_dir), "parquet", max_files_per_trigger=1)
        stream_ingest.start_stream_ingest(
            stream, raw_path, rej_path, ckpt, trigger={"availableNow": True}
        ).awaitTermination()

    # First run sees two files, the restart sees the third one only.
    for f in files[:2]:
        os.rename(f, str(topic_dir / os.path.basename(f)))
    run()
    first_count = read_raw(spark, raw_path).count()
    os.rename(files[2], str(topic_dir / os.path.basename(files[2])))
    run()
    run()  # nothing new: nothing is repeated

    messages = read_messages(spark, data_dir("odd"))
    expected_raw, expected_rejects = ingest.split_deliveries(messages)
    got_raw = read_raw(spark, raw_path)
    assert 0 < first_count < got_raw.count()
    assert_same_rows(spark_rows(expected_raw)[1], spark_rows(got_raw)[1], "raw rows")
    got_rejects = spark.read.parquet(rej_path)
    assert_same_rows(
        spark_rows(expected_rejects)[1],
        spark_rows(got_rejects.select("msg_offset", "received_at", "payload", "reason"))[1],
        "rejects",
    )
    assert got_raw.count() + got_rejects.count() == messages.count()
    # The raw table is partitioned by calendar parts.
    assert any(p.startswith("year=") for p in os.listdir(raw_path))
    assert got_raw.filter(F.col("event_id").isNull()).count() == 0


def test_live_counts_and_quarantine_share_the_topic(spark, tmp_path):
    stream = topic.read_topic_stream(spark, data_dir("odd") + "/event_messages.parquet", "parquet")
    counted, rejected = str(tmp_path / "counts"), str(tmp_path / "rejects")
    for _ in range(2):  # the second run finds nothing new
        stream_ingest.start_live_counts(
            stream, counted, rejected, str(tmp_path / "checkpoint"), trigger={"availableNow": True}
        ).awaitTermination()
    _, expected = duckdb_rows(ingest.LIVE_HOUR_VIEW_SQL, data_dir("odd"))
    assert_same_rows(expected, spark_rows(stream_ingest.read_live_counts(spark, counted))[1], "counts")
    rejects = ingest.payload_rejects(read_messages(spark, data_dir("odd")))
    assert_same_rows(spark_rows(rejects)[1], spark_rows(spark.read.parquet(rejected).select(*rejects.columns))[1], "rejects")
