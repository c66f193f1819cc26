"""Without a watermark, the live view equals the batch rebuild however the topic is split."""

import os

import pyarrow.parquet as pq
import pytest

from clickhaven import jobs
from clickhaven.sources import topic, views
from clickhaven.streaming import live_view
from tests.helpers import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("parts", [2, 5])
def test_live_view_equals_rebuild_for_any_split(spark, tmp_path, parts):
    table = pq.read_table(os.path.join(data_dir("odd"), "event_messages.parquet"))
    offsets = table.column("msg_offset").to_pylist()
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    for i in range(parts):
        # Interleaved files: every batch mixes old and new events, so late events recur.
        path = str(topic_dir / f"part-{i}.parquet")
        pq.write_table(table.filter([o % parts == i for o in offsets]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = topic.read_topic_stream(spark, str(topic_dir), "parquet", max_files_per_trigger=1)
    view_path = str(tmp_path / "hour")
    live_view.start_live_hour_view(stream, view_path, str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()
    expected = spark_rows(jobs.live_view_rebuild(spark, data_dir("odd")))[1]
    assert_same_rows(expected, spark_rows(views.read_view(spark, view_path, "hour"))[1], f"{parts} batches")
